-- Weight band of each stored BMI.
SELECT subject_id, date, bmi,
       CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'healthy'
            WHEN bmi < 30 THEN 'overweight' WHEN bmi >= 30 THEN 'above_range' END AS band
FROM body_store
