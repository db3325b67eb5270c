-- Coverage of each stored daily table plus implausible-calorie days.
SELECT subject_id, 'nutrition_daily' AS table_name, count(*) AS days, min(date) AS first_date,
       max(date) AS last_date,
       count(*) FILTER (WHERE calories < 500 OR calories > 5000) AS calorie_anomalies
FROM nutrition_store GROUP BY subject_id
UNION ALL
SELECT subject_id, 'activity_daily', count(*), min(date), max(date), NULL::BIGINT
FROM activity_store GROUP BY subject_id
UNION ALL
SELECT subject_id, 'body_composition', count(*), min(date), max(date), NULL::BIGINT
FROM body_store GROUP BY subject_id
