-- Intake minus burned per subject and day of either table.
SELECT coalesce(n.subject_id, a.subject_id) AS subject_id, coalesce(n.date, a.date) AS date,
       CAST(coalesce(n.calories, 0) - coalesce(a.calories_burned, 0) AS INTEGER) AS net_calories
FROM nutrition_store n FULL JOIN activity_store a ON n.subject_id = a.subject_id AND n.date = a.date
