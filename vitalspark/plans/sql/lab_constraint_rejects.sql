-- Lab rows breaking a not-null or length rule, with the first broken rule.
SELECT subject_id, test_date, test_name, reason FROM (
  SELECT *, CASE
    WHEN test_date IS NULL THEN 'null:test_date'
    WHEN panel_name IS NULL THEN 'null:panel_name'
    WHEN test_name IS NULL THEN 'null:test_name'
    WHEN length(panel_name) > 255 THEN 'length:panel_name'
    WHEN length(test_name) > 255 THEN 'length:test_name'
    WHEN length(result_text) > 255 THEN 'length:result_text'
    WHEN length(lab_name) > 255 THEN 'length:lab_name'
    WHEN length(result_flag) > 10 THEN 'length:result_flag'
    WHEN length(result_unit) > 50 THEN 'length:result_unit'
    WHEN length(reference_range_text) > 500 THEN 'length:reference_range_text' END AS reason
  FROM lab_store)
WHERE reason IS NOT NULL
