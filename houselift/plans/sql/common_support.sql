-- Per status: rows, p1 range and rows outside the other group's range.
WITH scan AS (
  SELECT NULLIF(f[1], '') AS household_id,
         CASE WHEN regexp_full_match(trim(NULLIF(f[2], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[2], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS estimated_hh_income,
         CASE WHEN regexp_full_match(trim(NULLIF(f[3], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[3], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS household_size,
         CASE WHEN regexp_full_match(trim(NULLIF(f[4], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[4], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_adults,
         CASE WHEN regexp_full_match(trim(NULLIF(f[5], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[5], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_children,
         NULLIF(f[6], '') AS tvonly, NULLIF(f[7], '') AS webonly, NULLIF(f[8], '') AS tvandweb,
         CASE WHEN regexp_full_match(trim(NULLIF(f[9], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[9], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS exposurestatus,
         CASE WHEN regexp_full_match(trim(NULLIF(f[10], '')), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(NULLIF(f[10], '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS predict,
         CASE WHEN regexp_full_match(NULLIF(f[11], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(NULLIF(f[11], '') AS DOUBLE)) THEN TRY_CAST(NULLIF(f[11], '') AS DOUBLE) END AS p0,
         CASE WHEN regexp_full_match(NULLIF(f[12], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(NULLIF(f[12], '') AS DOUBLE)) THEN TRY_CAST(NULLIF(f[12], '') AS DOUBLE) END AS p1
  FROM (SELECT string_split(line, '|') AS f FROM score_lines WHERE len(string_split(line, '|')) = 12)), kept AS (SELECT DISTINCT * FROM scan
  WHERE household_id IS NOT NULL AND exposurestatus IN (0, 1) AND p1 BETWEEN 0 AND 1),
g AS (SELECT exposurestatus, count(*) AS rows, min(p1) AS min_p1, max(p1) AS max_p1 FROM kept GROUP BY 1)
SELECT CAST(g.exposurestatus AS INT) AS exposurestatus, g.rows, g.min_p1, g.max_p1,
       CASE WHEN o.exposurestatus IS NOT NULL THEN
         (SELECT count(*) FROM kept k WHERE k.exposurestatus = g.exposurestatus AND (k.p1 < o.min_p1 OR k.p1 > o.max_p1)) END AS outside
FROM g LEFT JOIN g o ON o.exposurestatus = 1 - g.exposurestatus
