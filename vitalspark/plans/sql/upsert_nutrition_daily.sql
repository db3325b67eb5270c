-- Stored nutrition rows not in the batch, plus every batch row.
WITH daily AS (
WITH newest AS (SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('meals') AND ends_with(path, '.csv')) WHERE rn = 1),
rows AS (
  SELECT m.*, CASE WHEN regexp_full_match(regexp_replace(m.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(m.date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(m.date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(m.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(m.date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(m.date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts
  FROM meal_log m JOIN newest n ON m.subject_id = n.subject_id AND m.export_file = n.path)
SELECT subject_id, CAST(ts AS DATE) AS date,
       CAST(round(coalesce(sum(CAST(calories AS DECIMAL(38,10))), 0), 0) AS INTEGER) AS calories,
       coalesce(sum(fat_g), 0) AS fat_g,
       coalesce(sum(saturated_fat), 0) AS saturated_fat,
       coalesce(sum(polyunsaturated_fat), 0) AS polyunsaturated_fat,
       coalesce(sum(monounsaturated_fat), 0) AS monounsaturated_fat,
       coalesce(sum(trans_fat), 0) AS trans_fat,
       coalesce(sum(cholesterol), 0) AS cholesterol,
       coalesce(sum(carbohydrates_g), 0) AS carbohydrates_g,
       coalesce(sum(protein_g), 0) AS protein_g,
       coalesce(sum(fiber), 0) AS fiber,
       coalesce(sum(sugar), 0) AS sugar,
       coalesce(sum(sodium_mg), 0) AS sodium_mg,
       coalesce(sum(potassium), 0) AS potassium,
       coalesce(sum(vitamin_a), 0) AS vitamin_a,
       coalesce(sum(vitamin_c), 0) AS vitamin_c,
       coalesce(sum(calcium), 0) AS calcium,
       coalesce(sum(iron), 0) AS iron,
       CAST(count(meal) AS INTEGER) AS meal_count
FROM rows WHERE ts IS NOT NULL
GROUP BY subject_id, CAST(ts AS DATE)),
batch AS (SELECT *, CAST('{load_ts}' AS TIMESTAMP) AS created_at FROM daily)
SELECT s.* FROM nutrition_store s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.subject_id = s.subject_id AND b.date = s.date)
UNION ALL BY NAME
SELECT * FROM batch
