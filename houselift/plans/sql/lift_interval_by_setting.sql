-- Per Monte Carlo setting: runs, mean lift and mean widths of the 95% and 90% intervals.
WITH p AS (SELECT run, string_split(line, '|') AS f, len(string_split(line, '|')) AS n FROM lift_lines),
t AS (
  SELECT run,
         CASE WHEN n = 4 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS itr,
         CASE WHEN n = 4 AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS e,
         CASE WHEN n = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS u,
         CASE WHEN n = 4 AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS lift
  FROM p),
v AS (SELECT run, itr, lift, itr IS NOT NULL AND e IS NOT NULL AND u IS NOT NULL AND lift IS NOT NULL AS ok FROM t),
r AS (
  SELECT run, avg(lift) FILTER (WHERE ok) AS average,
         quantile_cont(lift, 0.975) FILTER (WHERE ok) - quantile_cont(lift, 0.025) FILTER (WHERE ok) AS w95,
         quantile_cont(lift, 0.95) FILTER (WHERE ok) - quantile_cont(lift, 0.05) FILTER (WHERE ok) AS w90
  FROM v GROUP BY run)
SELECT TRY_CAST(NULLIF(regexp_extract(run, 'monte_carlo_([0-9]+)_([0-9]+)$', 1), '') AS BIGINT) AS iterations,
       TRY_CAST(NULLIF(regexp_extract(run, 'monte_carlo_([0-9]+)_([0-9]+)$', 2), '') AS BIGINT) AS sample_size,
       count(*) AS runs, avg(average) AS mean_lift, avg(w95) AS mean_width_95, avg(w90) AS mean_width_90
FROM r GROUP BY ALL
