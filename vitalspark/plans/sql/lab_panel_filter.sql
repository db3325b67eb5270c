-- Lab results in range (every panel kept when none is chosen).
SELECT subject_id, test_date, panel_name, test_name, result_value, result_text, result_flag, result_unit, reference_range_text, reference_range_low, reference_range_high, is_abnormal, notes, lab_name FROM lab_store WHERE test_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'
