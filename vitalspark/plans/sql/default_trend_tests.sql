-- Tests charted by default per subject.
WITH names AS (SELECT DISTINCT subject_id, test_name FROM lab_store WHERE test_name IS NOT NULL),
m AS (SELECT *, (contains(lower(test_name), 'tsh') OR contains(lower(test_name), 'glucose') OR contains(lower(test_name), 'chol') OR contains(lower(test_name), 'ldl') OR contains(lower(test_name), 'hdl') OR contains(lower(test_name), 'a1c') OR contains(lower(test_name), 'triglycer')) AS marker FROM names),
r AS (SELECT *, bool_or(marker) OVER (PARTITION BY subject_id) AS any_marker,
             row_number() OVER (PARTITION BY subject_id ORDER BY test_name) AS rn FROM m)
SELECT subject_id, test_name FROM r WHERE CASE WHEN any_marker THEN marker ELSE rn <= 3 END
