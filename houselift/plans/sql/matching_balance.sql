-- Standardised attribute differences before and after matching on p1 within 0.01.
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
e AS (SELECT *, row_number() OVER () AS rowid FROM kept WHERE exposurestatus = 1),
c AS (SELECT household_id, p1, avg(estimated_hh_income) AS estimated_hh_income, avg(household_size) AS household_size,
             avg(number_adults) AS number_adults, avg(number_children) AS number_children
      FROM kept WHERE exposurestatus = 0 GROUP BY 1, 2),
ec AS (SELECT e AS x, c AS y, row_number() OVER (PARTITION BY e.rowid ORDER BY abs(e.p1 - c.p1), c.household_id COLLATE "C", c.p1) AS rn
       FROM e JOIN c ON abs(e.p1 - c.p1) <= 0.01),
p AS (SELECT x, y FROM ec WHERE rn = 1),
g AS (SELECT 'estimated_hh_income' AS attribute, (SELECT avg(estimated_hh_income) FROM kept WHERE exposurestatus = 1) AS exposed_mean,
        (SELECT avg(estimated_hh_income) FROM kept WHERE exposurestatus = 0) AS unexposed_mean,
        (SELECT avg(x.estimated_hh_income) FROM p) AS matched_exposed_mean, (SELECT avg(y.estimated_hh_income) FROM p) AS control_mean,
        sqrt(((SELECT var_samp(estimated_hh_income) FROM kept WHERE exposurestatus = 1) + (SELECT var_samp(estimated_hh_income) FROM kept WHERE exposurestatus = 0)) / 2) AS spread
      UNION ALL SELECT 'household_size' AS attribute, (SELECT avg(household_size) FROM kept WHERE exposurestatus = 1) AS exposed_mean,
        (SELECT avg(household_size) FROM kept WHERE exposurestatus = 0) AS unexposed_mean,
        (SELECT avg(x.household_size) FROM p) AS matched_exposed_mean, (SELECT avg(y.household_size) FROM p) AS control_mean,
        sqrt(((SELECT var_samp(household_size) FROM kept WHERE exposurestatus = 1) + (SELECT var_samp(household_size) FROM kept WHERE exposurestatus = 0)) / 2) AS spread
      UNION ALL SELECT 'number_adults' AS attribute, (SELECT avg(number_adults) FROM kept WHERE exposurestatus = 1) AS exposed_mean,
        (SELECT avg(number_adults) FROM kept WHERE exposurestatus = 0) AS unexposed_mean,
        (SELECT avg(x.number_adults) FROM p) AS matched_exposed_mean, (SELECT avg(y.number_adults) FROM p) AS control_mean,
        sqrt(((SELECT var_samp(number_adults) FROM kept WHERE exposurestatus = 1) + (SELECT var_samp(number_adults) FROM kept WHERE exposurestatus = 0)) / 2) AS spread
      UNION ALL SELECT 'number_children' AS attribute, (SELECT avg(number_children) FROM kept WHERE exposurestatus = 1) AS exposed_mean,
        (SELECT avg(number_children) FROM kept WHERE exposurestatus = 0) AS unexposed_mean,
        (SELECT avg(x.number_children) FROM p) AS matched_exposed_mean, (SELECT avg(y.number_children) FROM p) AS control_mean,
        sqrt(((SELECT var_samp(number_children) FROM kept WHERE exposurestatus = 1) + (SELECT var_samp(number_children) FROM kept WHERE exposurestatus = 0)) / 2) AS spread)
SELECT *, (exposed_mean - unexposed_mean) / NULLIF(spread, 0) AS difference_before,
       (matched_exposed_mean - control_mean) / NULLIF(spread, 0) AS difference_after FROM g
