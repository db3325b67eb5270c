-- Scale readings with NaN measures as NULL.
SELECT subject_id, export_file, time_of_measurement, CASE WHEN isnan(weight_lb) THEN NULL ELSE weight_lb END AS weight_lb, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CASE WHEN isnan(body_fat_pct) THEN NULL ELSE body_fat_pct END AS body_fat_pct, CASE WHEN isnan(fat_free_body_weight_lb) THEN NULL ELSE fat_free_body_weight_lb END AS fat_free_body_weight_lb, CASE WHEN isnan(subcutaneous_fat_pct) THEN NULL ELSE subcutaneous_fat_pct END AS subcutaneous_fat_pct, CASE WHEN isnan(visceral_fat) THEN NULL ELSE visceral_fat END AS visceral_fat, CASE WHEN isnan(body_water_pct) THEN NULL ELSE body_water_pct END AS body_water_pct, CASE WHEN isnan(skeletal_muscle_pct) THEN NULL ELSE skeletal_muscle_pct END AS skeletal_muscle_pct, CASE WHEN isnan(muscle_mass_lb) THEN NULL ELSE muscle_mass_lb END AS muscle_mass_lb, CASE WHEN isnan(bone_mass_lb) THEN NULL ELSE bone_mass_lb END AS bone_mass_lb, CASE WHEN isnan(protein_pct) THEN NULL ELSE protein_pct END AS protein_pct
FROM scale_readings
