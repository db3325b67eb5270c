-- Meal names and activity types counted per export file.
WITH vals AS (
  SELECT export_file, 'meal' AS kind, meal AS value FROM meal_log WHERE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END) IS NOT NULL
  UNION ALL
  SELECT export_file, 'activity', activity_type FROM workout_log WHERE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END) IS NOT NULL)
SELECT export_file, kind, value, count(*) AS n FROM vals WHERE value IS NOT NULL
GROUP BY export_file, kind, value
