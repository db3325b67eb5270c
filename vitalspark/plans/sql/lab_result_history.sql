-- Each stored lab result beside the same test's previous result for the subject.
WITH rows AS (
  SELECT subject_id, test_name, test_date,
         CASE WHEN isnan(result_value) THEN NULL ELSE result_value END AS result_value,
         coalesce(result_flag, '') AS flag
  FROM lab_store WHERE test_name IS NOT NULL AND test_date IS NOT NULL),
lagged AS (
  SELECT *, lag(test_date) OVER w AS previous_date, lag(result_value) OVER w AS previous_value,
         lag(flag) OVER w AS previous_flag
  FROM rows WINDOW w AS (PARTITION BY subject_id, test_name ORDER BY test_date))
SELECT subject_id, test_name, test_date, result_value, previous_date, previous_value,
       result_value - previous_value AS change, nullif(flag, '') AS result_flag,
       CASE WHEN previous_date IS NOT NULL THEN flag <> previous_flag END AS flag_changed
FROM lagged
