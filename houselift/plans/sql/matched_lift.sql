-- Lift of exposed rows over their nearest-score controls within 0.01.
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
  WHERE household_id IS NOT NULL AND exposurestatus IN (0, 1) AND p1 BETWEEN 0 AND 1), resp AS (SELECT DISTINCT household_id, 1 AS r FROM visits
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)),
e AS (SELECT household_id, p1, row_number() OVER () AS rowid FROM kept WHERE exposurestatus = 1),
c AS (SELECT DISTINCT household_id, p1 FROM kept WHERE exposurestatus = 0),
ec AS (SELECT e.household_id AS eh, c.household_id AS ch,
              row_number() OVER (PARTITION BY e.rowid ORDER BY abs(e.p1 - c.p1), c.household_id COLLATE "C", c.p1) AS rn
       FROM e JOIN c ON abs(e.p1 - c.p1) <= 0.01),
p AS (SELECT coalesce(re.r, 0) AS er, coalesce(rc.r, 0) AS cr FROM ec
      LEFT JOIN resp re ON re.household_id = ec.eh LEFT JOIN resp rc ON rc.household_id = ec.ch WHERE rn = 1),
g AS (SELECT count(*) AS pairs, avg(er) AS exposed_rate, avg(cr) AS control_rate FROM p)
SELECT pairs, (SELECT count(*) FROM e) - pairs AS unmatched, exposed_rate, control_rate,
       CASE WHEN pairs > 0 AND control_rate <> 0 THEN (exposed_rate - control_rate) / control_rate END AS lift
FROM g
