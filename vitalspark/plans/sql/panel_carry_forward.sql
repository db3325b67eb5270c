-- Each non-header line with the latest panel header before it in its file.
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
  FROM marked)
SELECT file, page_no, line_no, panel_name FROM carried WHERE NOT is_header
