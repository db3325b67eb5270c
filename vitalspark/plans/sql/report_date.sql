-- Test date of each report from its file name, else its modification date.
WITH files AS (SELECT file, max(mtime) AS mtime FROM report_pages GROUP BY file),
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
  FROM named)
SELECT * FROM report_date
