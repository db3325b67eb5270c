-- Stored nutrition days below 500 or above 5000 kcal, per subject.
SELECT subject_id, count(*) FILTER (WHERE calories < 500 OR calories > 5000) AS anomalies
FROM nutrition_store GROUP BY subject_id
