-- Rows of the score feed breaking each consistency rule.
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
  FROM (SELECT string_split(line, '|') AS f FROM score_lines WHERE len(string_split(line, '|')) = 12)),
c AS (
  SELECT count(*) AS checked,
    count(*) FILTER (WHERE p1 IS NULL OR p1 < 0 OR p1 > 1) AS p1_range,
    count(*) FILTER (WHERE p0 IS NOT NULL AND p1 IS NOT NULL AND abs(p0 + p1 - 1) > 1e-9) AS p0_p1_sum,
    count(*) FILTER (WHERE p1 BETWEEN 0 AND 1 AND predict IS NOT NULL AND predict <> CASE WHEN p1 >= 0.5 THEN 1 ELSE 0 END) AS predict_threshold,
    count(*) FILTER (WHERE NOT (coalesce(tvonly IN ('0', '1'), false) AND coalesce(webonly IN ('0', '1'), false) AND coalesce(tvandweb IN ('0', '1'), false))) AS flag_values,
    count(*) FILTER (WHERE coalesce(tvonly IN ('0', '1'), false) AND coalesce(webonly IN ('0', '1'), false) AND coalesce(tvandweb IN ('0', '1'), false)
                     AND coalesce(exposurestatus <> CASE WHEN '1' IN (tvonly, webonly, tvandweb) THEN 1 ELSE 0 END, true)) AS status_vs_flags,
    count(*) FILTER (WHERE estimated_hh_income IS NULL OR household_size IS NULL OR number_adults IS NULL OR number_children IS NULL) AS attribute_null
  FROM scan)
SELECT 'p1_range' AS "check", checked, p1_range AS failing FROM c
UNION ALL SELECT 'p0_p1_sum', checked, p0_p1_sum FROM c
UNION ALL SELECT 'predict_threshold', checked, predict_threshold FROM c
UNION ALL SELECT 'flag_values', checked, flag_values FROM c
UNION ALL SELECT 'status_vs_flags', checked, status_vs_flags FROM c
UNION ALL SELECT 'attribute_null', checked, attribute_null FROM c
