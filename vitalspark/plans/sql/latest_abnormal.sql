-- Each subject's ten most recent abnormal results in range.
SELECT subject_id, CAST(rank AS INTEGER) AS rank, test_date, panel_name, test_name, result_value, result_unit,
       result_flag, reference_range_text FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY test_date DESC, test_name) AS rank
  FROM lab_store WHERE test_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND is_abnormal)
WHERE rank <= 10
