-- Fat mass from weight and body-fat percentage.
SELECT subject_id, date, weight_lb * (body_fat_pct / 100) AS fat_mass_lb, muscle_mass_lb FROM body_store
