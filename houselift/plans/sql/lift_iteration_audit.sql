-- Per run: usable and rejected lines, repeated and missing iterations, inconsistent lifts.
WITH p AS (SELECT run, string_split(line, '|') AS f, len(string_split(line, '|')) AS n FROM lift_lines),
t AS (
  SELECT run,
         CASE WHEN n = 4 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS itr,
         CASE WHEN n = 4 THEN CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END END AS e,
         CASE WHEN n = 4 THEN CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END END AS u,
         CASE WHEN n = 4 THEN CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END END AS lift
  FROM p),
v AS (SELECT *, itr IS NOT NULL AND e IS NOT NULL AND u IS NOT NULL AND lift IS NOT NULL AS ok FROM t),
l AS (SELECT run, count(*) AS lines, count(*) FILTER (WHERE ok) AS usable,
             count(*) FILTER (WHERE ok AND (u = 0 OR abs(lift - (e - u) / u) > 1e-9 * greatest(1, abs(lift)))) AS inconsistent_lift
      FROM v GROUP BY run),
i AS (SELECT run, itr, count(*) AS c FROM v WHERE ok GROUP BY ALL),
s AS (SELECT run, max(itr) AS max_iteration, count(*) AS distinct_iterations,
             count(*) FILTER (WHERE c >= 2) AS repeated_iterations, count(*) FILTER (WHERE itr >= 0) AS nonneg
      FROM i GROUP BY run)
SELECT l.run, lines, usable, lines - usable AS rejected, max_iteration,
       coalesce(distinct_iterations, 0) AS distinct_iterations, coalesce(repeated_iterations, 0) AS repeated_iterations,
       CAST(CASE WHEN max_iteration >= 0 THEN max_iteration + 1 - nonneg ELSE 0 END AS BIGINT) AS missing_iterations,
       inconsistent_lift
FROM l LEFT JOIN s USING (run)
