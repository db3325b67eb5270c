-- Results, abnormal results, distinct panels and tests per subject.
SELECT subject_id, count(*) AS results, count(*) FILTER (WHERE is_abnormal) AS abnormal,
       count(DISTINCT panel_name) AS panels, count(DISTINCT test_name) AS tests
FROM lab_store GROUP BY subject_id
