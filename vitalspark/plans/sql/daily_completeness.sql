-- Per subject and month: days with a nutrition, activity or body row, and with any.
WITH rows AS (
  SELECT subject_id, date, 'n' AS t FROM nutrition_store
  UNION ALL SELECT subject_id, date, 'a' FROM activity_store
  UNION ALL SELECT subject_id, date, 'b' FROM body_store)
SELECT subject_id, strftime(date, '%Y-%m') AS month,
       count(DISTINCT CASE WHEN t = 'n' THEN date END) AS nutrition_days,
       count(DISTINCT CASE WHEN t = 'a' THEN date END) AS activity_days,
       count(DISTINCT CASE WHEN t = 'b' THEN date END) AS body_days,
       count(DISTINCT date) AS any_days,
       CAST(day(last_day(max(date))) AS BIGINT) AS days_in_month
FROM rows GROUP BY subject_id, strftime(date, '%Y-%m')
