-- Numeric lab results over time in range.
SELECT subject_id, test_date, test_name, result_value AS value FROM lab_store
WHERE test_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND result_value IS NOT NULL AND NOT isnan(result_value)
