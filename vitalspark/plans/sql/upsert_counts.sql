-- New and replaced batch days per subject and daily table.
WITH nb AS (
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
ab AS (
WITH newest AS (SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('workouts') AND ends_with(path, '.csv')) WHERE rn = 1),
rows AS (
  SELECT w.subject_id, w.activity_type, w.time, CASE WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(w.date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(w.date, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts,
         CASE WHEN regexp_full_match(replace(w.calories, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.calories, ',', '') AS DECIMAL(38,10)) END AS calories,
         CASE WHEN regexp_full_match(replace(w.steps, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.steps, ',', '') AS DECIMAL(38,10)) END AS steps,
         CASE WHEN regexp_full_match(replace(w.distance, ',', ''), '\d+(\.\d+)?') THEN CAST(replace(w.distance, ',', '') AS DOUBLE) END AS distance
  FROM workout_log w JOIN newest n ON w.subject_id = n.subject_id AND w.export_file = n.path)
SELECT subject_id, CAST(ts AS DATE) AS date,
       CAST(round(coalesce(sum(calories), 0), 0) AS INTEGER) AS calories_burned,
       coalesce(sum(distance), 0) AS distance,
       CAST(round(coalesce(sum(steps), 0), 0) AS INTEGER) AS steps,
       CAST(count(activity_type) AS INTEGER) AS activity_count
FROM rows WHERE ts IS NOT NULL
GROUP BY subject_id, CAST(ts AS DATE)),
bb AS (
WITH newest AS (SELECT subject_id, source, path, mtime, header FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, source ORDER BY mtime DESC, path DESC) AS rn FROM export_files WHERE source IN ('scale') AND ends_with(path, '.csv')) WHERE rn = 1),
rows AS (
  SELECT s.subject_id, CASE WHEN regexp_full_match(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g') AS TIMESTAMP) WHEN regexp_full_match(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g'), '[A-Za-z]+ \d{1,2}, \d{4} \d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]') THEN try_strptime(regexp_replace(s.time_of_measurement, '^\s+|\s+$', '', 'g'), '%B %d, %Y %I:%M:%S %p') END AS ts, CASE WHEN isnan(s.weight_lb) THEN NULL ELSE s.weight_lb END AS weight_lb, CASE WHEN isnan(s.bmi) THEN NULL ELSE s.bmi END AS bmi, CASE WHEN isnan(s.body_fat_pct) THEN NULL ELSE s.body_fat_pct END AS body_fat_pct, CASE WHEN isnan(s.fat_free_body_weight_lb) THEN NULL ELSE s.fat_free_body_weight_lb END AS fat_free_body_weight_lb, CASE WHEN isnan(s.subcutaneous_fat_pct) THEN NULL ELSE s.subcutaneous_fat_pct END AS subcutaneous_fat_pct, CASE WHEN isnan(s.visceral_fat) THEN NULL ELSE s.visceral_fat END AS visceral_fat, CASE WHEN isnan(s.body_water_pct) THEN NULL ELSE s.body_water_pct END AS body_water_pct, CASE WHEN isnan(s.skeletal_muscle_pct) THEN NULL ELSE s.skeletal_muscle_pct END AS skeletal_muscle_pct, CASE WHEN isnan(s.muscle_mass_lb) THEN NULL ELSE s.muscle_mass_lb END AS muscle_mass_lb, CASE WHEN isnan(s.bone_mass_lb) THEN NULL ELSE s.bone_mass_lb END AS bone_mass_lb, CASE WHEN isnan(s.protein_pct) THEN NULL ELSE s.protein_pct END AS protein_pct, s.bmr_kcal, s.metabolic_age
  FROM scale_readings s JOIN newest n ON s.subject_id = n.subject_id AND s.export_file = n.path),
ranked AS (
  SELECT *, CAST(ts AS DATE) AS date, row_number() OVER (
    PARTITION BY subject_id, CAST(ts AS DATE)
    ORDER BY ts DESC, weight_lb DESC NULLS LAST, body_fat_pct DESC NULLS LAST, bmi DESC NULLS LAST,
             fat_free_body_weight_lb DESC NULLS LAST, subcutaneous_fat_pct DESC NULLS LAST, visceral_fat DESC NULLS LAST, body_water_pct DESC NULLS LAST, skeletal_muscle_pct DESC NULLS LAST, muscle_mass_lb DESC NULLS LAST, bone_mass_lb DESC NULLS LAST, protein_pct DESC NULLS LAST, bmr_kcal DESC NULLS LAST, metabolic_age DESC NULLS LAST) AS rn
  FROM rows WHERE ts IS NOT NULL)
SELECT subject_id, date, weight_lb, bmi, body_fat_pct, fat_free_body_weight_lb, subcutaneous_fat_pct, visceral_fat, body_water_pct, skeletal_muscle_pct, muscle_mass_lb, bone_mass_lb, protein_pct, bmr_kcal, metabolic_age FROM ranked WHERE rn = 1)
SELECT b.subject_id, 'nutrition_daily' AS table_name, count(*) FILTER (WHERE s.subject_id IS NULL) AS inserted, count(*) FILTER (WHERE s.subject_id IS NOT NULL) AS updated FROM nb b LEFT JOIN (SELECT DISTINCT subject_id, date FROM nutrition_store) s ON b.subject_id = s.subject_id AND b.date = s.date GROUP BY b.subject_id
UNION ALL
SELECT b.subject_id, 'activity_daily' AS table_name, count(*) FILTER (WHERE s.subject_id IS NULL) AS inserted, count(*) FILTER (WHERE s.subject_id IS NOT NULL) AS updated FROM ab b LEFT JOIN (SELECT DISTINCT subject_id, date FROM activity_store) s ON b.subject_id = s.subject_id AND b.date = s.date GROUP BY b.subject_id
UNION ALL
SELECT b.subject_id, 'body_composition' AS table_name, count(*) FILTER (WHERE s.subject_id IS NULL) AS inserted, count(*) FILTER (WHERE s.subject_id IS NOT NULL) AS updated FROM bb b LEFT JOIN (SELECT DISTINCT subject_id, date FROM body_store) s ON b.subject_id = s.subject_id AND b.date = s.date GROUP BY b.subject_id
