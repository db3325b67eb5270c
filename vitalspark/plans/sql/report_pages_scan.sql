-- Non-blank pages per listed report file and whether it is usable.
WITH listing AS (SELECT path AS file, subject_id FROM export_files WHERE source = 'lab_reports'),
pages AS (SELECT file, count(*) AS pages FROM report_pages
          WHERE text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> '' GROUP BY file)
SELECT l.file, l.subject_id, coalesce(p.pages, 0) AS pages, coalesce(p.pages, 0) > 0 AS usable
FROM listing l LEFT JOIN pages p ON l.file = p.file
