-- Lift from inverse-probability-weighted response rates, p1 trimmed to [0.01, 0.99].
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
  FROM (SELECT string_split(line, '|') AS f FROM score_lines WHERE len(string_split(line, '|')) = 12)), resp AS (SELECT DISTINCT household_id, 1 AS r FROM visits
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)),
rows AS (SELECT DISTINCT * FROM scan WHERE household_id IS NOT NULL AND exposurestatus IN (0, 1)),
x AS (SELECT exposurestatus, p1, coalesce(r, 0) AS response,
             p1 IS NOT NULL AND p1 >= 0.01 AND p1 <= 0.99 AS used
      FROM rows LEFT JOIN resp USING (household_id)),
g AS (SELECT count(*) FILTER (WHERE used) AS rows_used, count(*) FILTER (WHERE NOT used) AS rows_trimmed,
        sum(response / p1) FILTER (WHERE used AND exposurestatus = 1) / sum(1 / p1) FILTER (WHERE used AND exposurestatus = 1) AS exposed_rate,
        sum(response / (1 - p1)) FILTER (WHERE used AND exposurestatus = 0) / sum(1 / (1 - p1)) FILTER (WHERE used AND exposurestatus = 0) AS unexposed_rate
      FROM x)
SELECT *, CASE WHEN unexposed_rate <> 0 THEN (exposed_rate - unexposed_rate) / unexposed_rate END AS lift FROM g
