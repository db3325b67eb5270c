-- Numbered, stripped, non-empty lines of each report page.
WITH pieces AS (
  SELECT file, subject_id, page_no, unnest(string_split(text, chr(10))) AS piece,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM report_pages WHERE text IS NOT NULL),
lines AS (
  SELECT file, subject_id, page_no, CAST(line_no AS INTEGER) AS line_no, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS line
  FROM pieces WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> '')
SELECT file, subject_id, page_no, line_no, line FROM lines
