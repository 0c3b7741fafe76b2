-- Per Monte Carlo run: usable lines, five-number summary, mean, intervals, last iteration.
WITH p AS (SELECT run, string_split(line, '|') AS f, len(string_split(line, '|')) AS n FROM lift_lines),
t AS (
  SELECT run,
         CASE WHEN n = 4 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS itr,
         CASE WHEN n = 4 AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS e,
         CASE WHEN n = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS u,
         CASE WHEN n = 4 AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS lift
  FROM p),
v AS (SELECT run, itr, lift, itr IS NOT NULL AND e IS NOT NULL AND u IS NOT NULL AND lift IS NOT NULL AS ok FROM t)
SELECT run, count(*) FILTER (WHERE ok) AS n, count(*) FILTER (WHERE NOT ok) AS rejected,
       min(lift) FILTER (WHERE ok) AS minimum,
       quantile_cont(lift, 0.25) FILTER (WHERE ok) AS q1,
       quantile_cont(lift, 0.5) FILTER (WHERE ok) AS q2,
       quantile_cont(lift, 0.75) FILTER (WHERE ok) AS q3,
       max(lift) FILTER (WHERE ok) AS maximum,
       avg(lift) FILTER (WHERE ok) AS average,
       quantile_cont(lift, 0.025) FILTER (WHERE ok) AS lo95,
       quantile_cont(lift, 0.975) FILTER (WHERE ok) AS hi95,
       quantile_cont(lift, 0.05) FILTER (WHERE ok) AS lo90,
       quantile_cont(lift, 0.95) FILTER (WHERE ok) AS hi90,
       max(itr) FILTER (WHERE ok) AS max_iteration
FROM v GROUP BY run
