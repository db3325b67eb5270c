-- Rows, valid rows, date range and weight range per export file.
WITH rows AS (
  SELECT export_file, 'meals' AS source, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts, NULL::DOUBLE AS weight_lb FROM meal_log
  UNION ALL
  SELECT export_file, 'workouts', CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END, NULL::DOUBLE FROM workout_log
  UNION ALL
  SELECT export_file, 'scale', CASE WHEN regexp_full_match(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(time_of_measurement, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END, CASE WHEN isnan(weight_lb) THEN NULL ELSE weight_lb END FROM scale_readings)
SELECT export_file, source, count(*) AS rows, count(ts) AS valid_rows,
       CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       min(weight_lb) FILTER (WHERE ts IS NOT NULL AND source = 'scale') AS min_weight,
       max(weight_lb) FILTER (WHERE ts IS NOT NULL AND source = 'scale') AS max_weight
FROM rows GROUP BY export_file, source
