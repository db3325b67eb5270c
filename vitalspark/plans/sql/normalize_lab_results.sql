-- Stored lab rows with optional texts never NULL and the flag never NULL.
SELECT subject_id, test_date, test_name, panel_name, coalesce(result_text, '') AS result_text,
       coalesce(result_flag, '') AS result_flag, coalesce(result_unit, '') AS result_unit,
       coalesce(reference_range_text, '') AS reference_range_text, coalesce(notes, '') AS notes,
       coalesce(is_abnormal, false) AS is_abnormal
FROM lab_store
