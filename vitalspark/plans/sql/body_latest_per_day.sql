-- Last scale reading of each day from each subject's newest scale export.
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
SELECT subject_id, date, weight_lb, bmi, body_fat_pct, fat_free_body_weight_lb, subcutaneous_fat_pct, visceral_fat, body_water_pct, skeletal_muscle_pct, muscle_mass_lb, bone_mass_lb, protein_pct, bmr_kcal, metabolic_age FROM ranked WHERE rn = 1
