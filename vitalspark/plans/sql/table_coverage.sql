-- Days, first and last date of each stored daily table per subject.
SELECT subject_id, 'nutrition_daily' AS table_name, count(*) AS days, min(date) AS first_date,
       max(date) AS last_date
FROM nutrition_store GROUP BY subject_id
UNION ALL
SELECT subject_id, 'activity_daily', count(*), min(date), max(date)
FROM activity_store GROUP BY subject_id
UNION ALL
SELECT subject_id, 'body_composition', count(*), min(date), max(date)
FROM body_store GROUP BY subject_id
