-- Vendor header names per source and the stored column each maps to.
WITH raw AS (
  SELECT source, unnest(string_split(header, ',')) AS piece
  FROM export_files WHERE source IN ('meals', 'workouts', 'scale') AND header IS NOT NULL),
names AS (SELECT DISTINCT source, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS header_name FROM raw)
SELECT source, header_name,
  CASE source
    WHEN 'meals' THEN CASE header_name
      WHEN 'Date' THEN 'date' WHEN 'Calories' THEN 'calories' WHEN 'Fat (g)' THEN 'fat_g'
      WHEN 'Carbohydrates (g)' THEN 'carbohydrates_g' WHEN 'Protein (g)' THEN 'protein_g'
      WHEN 'Sodium (mg)' THEN 'sodium_mg'
      ELSE CASE WHEN lower(replace(header_name, ' ', '_')) IN ('fat_g', 'saturated_fat', 'polyunsaturated_fat', 'monounsaturated_fat', 'trans_fat', 'cholesterol', 'carbohydrates_g', 'protein_g', 'fiber', 'sugar', 'sodium_mg', 'potassium', 'vitamin_a', 'vitamin_c', 'calcium', 'iron')
                THEN lower(replace(header_name, ' ', '_')) END END
    WHEN 'workouts' THEN CASE header_name
      WHEN 'Date' THEN 'date' WHEN 'Calories' THEN 'calories_burned' WHEN 'Distance' THEN 'distance'
      WHEN 'Steps' THEN 'steps' END
    WHEN 'scale' THEN CASE header_name
      WHEN 'Weight(lb)' THEN 'weight_lb' WHEN 'BMI' THEN 'bmi' WHEN 'Body Fat(%)' THEN 'body_fat_pct'
      WHEN 'Fat-free Body Weight(lb)' THEN 'fat_free_body_weight_lb'
      WHEN 'Subcutaneous Fat(%)' THEN 'subcutaneous_fat_pct' WHEN 'Visceral Fat' THEN 'visceral_fat'
      WHEN 'Body Water(%)' THEN 'body_water_pct' WHEN 'Skeletal Muscle(%)' THEN 'skeletal_muscle_pct'
      WHEN 'Muscle Mass(lb)' THEN 'muscle_mass_lb' WHEN 'Bone Mass(lb)' THEN 'bone_mass_lb'
      WHEN 'Protein(%)' THEN 'protein_pct' WHEN 'BMR(kcal)' THEN 'bmr_kcal'
      WHEN 'Metabolic Age' THEN 'metabolic_age' WHEN 'Time of Measurement' THEN 'date' END
  END AS target
FROM names
