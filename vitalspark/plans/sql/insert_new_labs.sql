-- Stored lab rows plus parsed results whose subject, date and test are new.
WITH pieces AS (
  SELECT file, subject_id, page_no, unnest(string_split(text, chr(10))) AS piece,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM report_pages WHERE text IS NOT NULL),
lines AS (
  SELECT file, subject_id, page_no, CAST(line_no AS INTEGER) AS line_no, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS line
  FROM pieces WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''),
marked AS (SELECT *, length(line) > 5 AND (contains(upper(line), 'LIPID PANEL') OR contains(upper(line), 'COMPREHENSIVE METABOLIC PANEL') OR contains(upper(line), 'CBC (INCLUDES DIFF/PLT)') OR contains(upper(line), 'TSH+FREE T4') OR contains(upper(line), 'TSH W/REFLEX') OR contains(upper(line), 'HEMOGLOBIN A1C') OR contains(upper(line), 'INSULIN') OR contains(upper(line), 'ZINC') OR contains(upper(line), 'VITAMIN B12/FOLATE') OR contains(upper(line), 'URINALYSIS') OR contains(upper(line), 'HIV') OR contains(upper(line), 'MEASLES') OR contains(upper(line), 'MUMPS') OR contains(upper(line), 'RUBELLA') OR contains(upper(line), 'MMR')) AS is_header FROM lines),
carried AS (
  SELECT *, coalesce(last_value(CASE WHEN is_header THEN line END IGNORE NULLS) OVER (
           PARTITION BY file ORDER BY page_no, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'Uncategorized') AS panel_name
  FROM marked),
res AS (
  SELECT file, subject_id, page_no, line_no, panel_name, line,
         regexp_replace(split_part(line, 'Reference Range:', 1), '^\s+|\s+$', '', 'g') AS test_info,
         regexp_replace(split_part(line, 'Reference Range:', 2), '^\s+|\s+$', '', 'g') AS ref_info
  FROM carried
  WHERE NOT is_header AND length(line) >= 10 AND NOT (starts_with(line, 'Analyte') OR starts_with(line, 'DOB:') OR starts_with(line, 'Value') OR starts_with(line, 'Report') OR starts_with(line, 'Sex:') OR starts_with(line, 'Phone:')) AND NOT (contains(lower(line), 'http') OR contains(lower(line), 'guidelines') OR contains(lower(line), 'control in') OR contains(lower(line), 'standards of'))
    AND (length(line) - length(replace(line, 'Reference Range:', ''))) = 16),
num AS (
  SELECT *, regexp_replace(regexp_replace(test_info, '([0-9]+\.?[0-9]*)\s*([HL]?)\s*$', ''), '^\s+|\s+$', '', 'g') AS test_name,
         try_cast(regexp_extract(test_info, '([0-9]+\.?[0-9]*)\s*([HL]?)\s*$', 1) AS DOUBLE) AS result_value,
         nullif(regexp_extract(test_info, '([0-9]+\.?[0-9]*)\s*([HL]?)\s*$', 2), '') AS result_flag
  FROM res WHERE regexp_matches(test_info, '([0-9]+\.?[0-9]*)\s*([HL]?)\s*$')),
numeric AS (
  SELECT * EXCLUDE (result_flag), result_flag,
         concat_ws(' ', coalesce(CASE WHEN ends_with(regexp_replace(CAST(try_cast(result_value AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '.') THEN regexp_replace(CAST(try_cast(result_value AS DECIMAL(38,10)) AS VARCHAR), '0+$', '') || '0' ELSE regexp_replace(CAST(try_cast(result_value AS DECIMAL(38,10)) AS VARCHAR), '0+$', '') END, CAST(result_value AS VARCHAR)), result_flag) AS result_text FROM num),
tx AS (
  SELECT *, regexp_matches(test_info, '[HL]\s*$') AS flagged,
         regexp_split_to_array(test_info, '\s+') AS words
  FROM res WHERE NOT regexp_matches(test_info, '([0-9]+\.?[0-9]*)\s*([HL]?)\s*$')),
textual AS (
  SELECT * EXCLUDE (flagged, words),
         CASE WHEN flagged THEN regexp_replace(regexp_replace(test_info, '\s*[HL]\s*$', ''), '^\s+|\s+$', '', 'g')
              ELSE array_to_string(words[1:len(words) - 1], ' ') END AS test_name,
         NULL::DOUBLE AS result_value,
         CASE WHEN flagged THEN regexp_extract(test_info, '([HL])\s*$', 1) END AS result_flag,
         CASE WHEN NOT flagged THEN words[len(words)] END AS result_text
  FROM tx
  WHERE flagged OR (len(words) >= 2 AND length(words[len(words)]) < 20
                    AND upper(words[len(words)]) = words[len(words)]
                    AND lower(words[len(words)]) <> words[len(words)])),
parsed AS (
  SELECT file, subject_id, page_no, line_no, panel_name, test_name, result_value, result_text, result_flag, ref_info
  FROM numeric
  UNION ALL
  SELECT file, subject_id, page_no, line_no, panel_name, test_name, result_value, result_text, result_flag, ref_info
  FROM textual),
flagged AS (
  SELECT *, coalesce(result_flag IN ('H', 'L'), false) AS is_abnormal FROM parsed WHERE length(test_name) >= 3),
files AS (SELECT file, max(mtime) AS mtime FROM report_pages GROUP BY file),
parts AS (
  SELECT file, mtime,
         string_split(regexp_replace(regexp_extract(file, '([^/]*)$', 1), '\.[^.]*$', ''), '_') AS p
  FROM files),
nums AS (
  SELECT file, mtime, len(p) AS np,
         CASE WHEN regexp_full_match(p[2], '\d+') THEN try_cast(p[2] AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(p[3], '\d+') THEN try_cast(p[3] AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(p[4], '\d+') THEN try_cast(p[4] AS INTEGER) END AS y
  FROM parts),
named AS (
  SELECT file, mtime,
         CASE WHEN np >= 4 AND m IS NOT NULL AND d IS NOT NULL AND y IS NOT NULL THEN
           CASE WHEN y < 50 THEN y + 2000 WHEN y < 100 THEN y + 1900 ELSE y END END AS yy, m, d
  FROM nums),
report_date AS (
  SELECT file,
         coalesce(CASE WHEN yy BETWEEN 1 AND 9999 THEN try_cast(printf('%04d-%02d-%02d', yy, m, d) AS DATE) END,
                  CAST(mtime AS DATE)) AS test_date,
         (CASE WHEN yy BETWEEN 1 AND 9999 THEN try_cast(printf('%04d-%02d-%02d', yy, m, d) AS DATE) END) IS NOT NULL AS from_name
  FROM named),
batch AS (
  SELECT f.subject_id, r.test_date, f.panel_name, f.test_name, f.result_value,
         coalesce(f.result_text, '') AS result_text, coalesce(f.result_flag, '') AS result_flag,
         coalesce(nullif(regexp_extract(f.ref_info, '(mg/dL|g/dL|mmol/L|mIU/L|uIU/mL|pg/mL|ng/dL|ng/mL|mcg/dL|U/L|%|Thousand/uL|Million/uL|cells/uL|fL|pg|AU/mL|Index)', 1), ''), '') AS result_unit,
         coalesce(f.ref_info, '') AS reference_range_text,
         CASE WHEN regexp_matches(f.ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(f.ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)', 1) AS DOUBLE)
            WHEN regexp_matches(f.ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(f.ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END AS reference_range_low,
       CASE WHEN regexp_matches(f.ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(f.ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)', 2) AS DOUBLE)
            WHEN regexp_matches(f.ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)') THEN NULL
            WHEN regexp_matches(f.ref_info, '<\s*=?\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(f.ref_info, '<\s*=?\s*([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END AS reference_range_high,
         f.is_abnormal, NULL::VARCHAR AS notes, 'Quest Diagnostics' AS lab_name,
         CAST('{load_ts}' AS TIMESTAMP) AS created_at, f.file, f.page_no, f.line_no
  FROM flagged f JOIN report_date r ON f.file = r.file),
checked AS (SELECT *, CASE
    WHEN test_date IS NULL THEN 'null:test_date' WHEN panel_name IS NULL THEN 'null:panel_name'
    WHEN test_name IS NULL THEN 'null:test_name' WHEN length(panel_name) > 255 THEN 'length:panel_name'
    WHEN length(test_name) > 255 THEN 'length:test_name' WHEN length(result_text) > 255 THEN 'length:result_text'
    WHEN length(lab_name) > 255 THEN 'length:lab_name' WHEN length(result_flag) > 10 THEN 'length:result_flag'
    WHEN length(result_unit) > 50 THEN 'length:result_unit'
    WHEN length(reference_range_text) > 500 THEN 'length:reference_range_text' END AS reason FROM batch),
accepted AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, test_date, test_name
                                              ORDER BY file, page_no, line_no) AS rn FROM accepted)
  WHERE rn = 1),
new_rows AS (
  SELECT * FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM lab_store s WHERE s.subject_id = f.subject_id AND s.test_date = f.test_date
                                AND s.test_name = f.test_name))
SELECT subject_id, test_date, panel_name, test_name, result_value, result_text, result_flag, result_unit, reference_range_text, reference_range_low, reference_range_high, is_abnormal, notes, lab_name, created_at FROM lab_store
UNION ALL BY NAME
SELECT subject_id, test_date, panel_name, test_name, result_value, result_text, result_flag, result_unit, reference_range_text, reference_range_low, reference_range_high, is_abnormal, notes, lab_name, created_at FROM new_rows
