-- Daily steps and distance beside the subject's mean over the period.
SELECT subject_id, date, steps, distance,
       avg(steps) OVER (PARTITION BY subject_id) AS avg_steps,
       avg(distance) OVER (PARTITION BY subject_id) AS avg_distance
FROM activity_store WHERE date BETWEEN DATE '{start_date}' AND DATE '{end_date}'
