-- Per subject, days inserted and updated by loading the newest scale export.
WITH newest AS (SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('scale') AND ends_with(path, '.csv')) WHERE rn = 1),
ok AS (SELECT * FROM newest WHERE coalesce(list_has_all(list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ['Time of Measurement', 'Weight(lb)', 'BMI', 'Body Fat(%)']), false)),
rows AS (SELECT t.subject_id, CASE WHEN regexp_full_match(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(t.time_of_measurement, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts FROM scale_readings t
         JOIN ok ON t.subject_id = ok.subject_id AND t.export_file = ok.path),
batch AS (SELECT DISTINCT subject_id, CAST(ts AS DATE) AS date FROM rows WHERE ts IS NOT NULL),
counts AS (SELECT b.subject_id, 'x' AS table_name, count(*) FILTER (WHERE s.subject_id IS NULL) AS inserted, count(*) FILTER (WHERE s.subject_id IS NOT NULL) AS updated FROM batch b LEFT JOIN (SELECT DISTINCT subject_id, date FROM body_store) s ON b.subject_id = s.subject_id AND b.date = s.date GROUP BY b.subject_id),
bad AS (SELECT subject_id, count(*) FILTER (WHERE ts IS NULL) AS bad_dates FROM rows GROUP BY subject_id)
SELECT ok.subject_id, coalesce(c.inserted, 0) AS inserted, coalesce(c.updated, 0) AS updated,
       coalesce(bad.bad_dates, 0) AS bad_dates
FROM ok LEFT JOIN counts c ON ok.subject_id = c.subject_id LEFT JOIN bad ON ok.subject_id = bad.subject_id
