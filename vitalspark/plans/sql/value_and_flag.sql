-- Stored result cells split into number, flag and text.
SELECT subject_id, test_date, test_name,
       CASE WHEN result_text IS NULL OR result_text = '' THEN NULL
            WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(result_text, '^\s+|\s+$', '', 'g'), '\s*[HL]\s*$', ''), '^\s+|\s+$', '', 'g'), '[0-9]+\.?[0-9]*') THEN try_cast(regexp_replace(regexp_replace(regexp_replace(result_text, '^\s+|\s+$', '', 'g'), '\s*[HL]\s*$', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       CASE WHEN result_text IS NULL OR result_text = '' THEN NULL
            ELSE nullif(regexp_extract(regexp_replace(result_text, '^\s+|\s+$', '', 'g'), '([HL])\s*$', 1), '') END AS flag,
       CASE WHEN result_text IS NULL OR result_text = '' THEN NULL ELSE regexp_replace(result_text, '^\s+|\s+$', '', 'g') END AS text
FROM lab_store
