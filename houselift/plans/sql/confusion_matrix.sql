-- Predicted class against exposure status of the de-duplicated score feed.
WITH p AS (SELECT DISTINCT string_split(line, '|') AS f FROM score_lines WHERE len(string_split(line, '|')) = 12),
t AS (
  SELECT CASE WHEN regexp_full_match(trim(f[9]), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(f[9]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label,
         CASE WHEN regexp_full_match(trim(f[10]), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(f[10]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS prediction,
         f
  FROM p),
d AS (SELECT DISTINCT * FROM t),
k AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)),
c AS (SELECT label, prediction, count(*) AS rows FROM d WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL)
SELECT CAST(k.label AS INT) AS label, CAST(k.prediction AS INT) AS prediction, coalesce(c.rows, 0) AS rows,
       CASE WHEN sum(coalesce(c.rows, 0)) OVER () > 0 THEN coalesce(c.rows, 0) / sum(coalesce(c.rows, 0)) OVER () END AS share
FROM k LEFT JOIN c ON k.label = c.label AND k.prediction = c.prediction
