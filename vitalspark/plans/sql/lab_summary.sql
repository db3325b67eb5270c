-- Lab totals, abnormal count and share, latest date per subject in range.
SELECT subject_id, count(*) AS total, count(*) FILTER (WHERE is_abnormal) AS abnormal,
       100.0 * count(*) FILTER (WHERE is_abnormal) / count(*) AS abnormal_pct, max(test_date) AS latest
FROM lab_store WHERE test_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' GROUP BY subject_id
