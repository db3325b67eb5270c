-- Parsed results with is_abnormal, short test names dropped.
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
  SELECT *, coalesce(result_flag IN ('H', 'L'), false) AS is_abnormal FROM parsed WHERE length(test_name) >= 3)
SELECT file, page_no, line_no, test_name, result_flag, is_abnormal FROM flagged
