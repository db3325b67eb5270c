-- Low and high bounds of each result line's range text.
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
    AND (length(line) - length(replace(line, 'Reference Range:', ''))) = 16)
SELECT file, page_no, line_no,
       CASE WHEN regexp_matches(ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)', 1) AS DOUBLE)
            WHEN regexp_matches(ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END AS reference_range_low,
       CASE WHEN regexp_matches(ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(ref_info, '([0-9]+\.?[0-9]*)\s*-\s*([0-9]+\.?[0-9]*)', 2) AS DOUBLE)
            WHEN regexp_matches(ref_info, '>\s*(?:OR\s*=\s*)?([0-9]+\.?[0-9]*)') THEN NULL
            WHEN regexp_matches(ref_info, '<\s*=?\s*([0-9]+\.?[0-9]*)') THEN try_cast(regexp_extract(ref_info, '<\s*=?\s*([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END AS reference_range_high
FROM res
