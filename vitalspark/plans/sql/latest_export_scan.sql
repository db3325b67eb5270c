-- Newest CSV per subject and export source.
SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('meals', 'workouts', 'scale') AND ends_with(path, '.csv')) WHERE rn = 1
