-- Workout sums per day and exact activity type, with timed rows.
WITH newest AS (SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('workouts') AND ends_with(path, '.csv')) WHERE rn = 1),
rows AS (
  SELECT w.subject_id, w.activity_type, w.time, CASE WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(w.date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts,
         CASE WHEN regexp_full_match(replace(w.calories, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.calories, ',', '') AS DECIMAL(38,10)) END AS calories,
         CASE WHEN regexp_full_match(replace(w.steps, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.steps, ',', '') AS DECIMAL(38,10)) END AS steps,
         CASE WHEN regexp_full_match(replace(w.distance, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.distance, ',', '') AS DOUBLE) END AS distance
  FROM workout_log w JOIN newest n ON w.subject_id = n.subject_id AND w.export_file = n.path)
SELECT subject_id, CAST(ts AS DATE) AS date, activity_type,
       coalesce(sum(CAST(calories AS DOUBLE)), 0) AS calories_burned,
       coalesce(sum(distance), 0) AS distance,
       coalesce(sum(CAST(steps AS DOUBLE)), 0) AS steps,
       count(time) AS timed
FROM rows WHERE ts IS NOT NULL AND activity_type IS NOT NULL
GROUP BY subject_id, CAST(ts AS DATE), activity_type
