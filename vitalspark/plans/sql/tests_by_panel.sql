-- Lab results per subject and panel in range.
SELECT subject_id, panel_name, count(*) AS n FROM lab_store WHERE test_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' GROUP BY subject_id, panel_name
