-- Workout numbers exported as text, as doubles.
SELECT subject_id, export_file, CASE WHEN regexp_full_match(replace(calories, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(calories, ',', '') AS DOUBLE) END AS calories, CASE WHEN regexp_full_match(replace(distance, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(distance, ',', '') AS DOUBLE) END AS distance,
       CASE WHEN regexp_full_match(replace(steps, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(steps, ',', '') AS DOUBLE) END AS steps
FROM workout_log
