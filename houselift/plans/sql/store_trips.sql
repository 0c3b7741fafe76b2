-- Sightings of one household at one market that overlap or touch, joined into trips.
WITH s AS (
  SELECT household_id, market, source, epoch_us(visit_start) AS a, epoch_us(visit_start) + CAST(round(visit_duration_minutes * 60000000) AS BIGINT) AS b
  FROM (SELECT DISTINCT * FROM visits) WHERE visit_duration_minutes BETWEEN 0 AND 240 AND NOT isnan(visit_duration_minutes)),
g AS (SELECT *, CASE WHEN a > max(b) OVER w THEN 1 ELSE 0 END AS fresh FROM s
      WINDOW w AS (PARTITION BY household_id, market ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT *, sum(fresh) OVER (PARTITION BY household_id, market ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS trip FROM g),
m AS (SELECT household_id, market, min(a) AS a, max(b) AS b, count(*) AS sightings, count(DISTINCT source) AS sources FROM t GROUP BY household_id, market, trip)
SELECT household_id, market, make_timestamp(a) AS trip_start, make_timestamp(b) AS trip_end, sightings, sources,
       (b - a) / 60000000.0 AS minutes, CAST((b - a) / 60000000.0 BETWEEN 30 AND 240 AS INT) AS qualifies
FROM m
