-- Distinct visit rows and households per duration class.
WITH v AS (SELECT DISTINCT * FROM visits),
c AS (
  SELECT household_id,
         CASE WHEN visit_duration_minutes IS NULL THEN 'null'
              WHEN isnan(visit_duration_minutes) THEN 'nan'
              WHEN visit_duration_minutes < 0 THEN 'negative'
              WHEN visit_duration_minutes < 30 THEN 'short'
              WHEN visit_duration_minutes <= 240 THEN 'qualifying'
              ELSE 'long' END AS duration_class
  FROM v),
k AS (SELECT * FROM (VALUES ('null'), ('nan'), ('negative'), ('short'), ('qualifying'), ('long')) t(duration_class))
SELECT k.duration_class, count(c.household_id) AS visits, count(DISTINCT c.household_id) AS households
FROM k LEFT JOIN c ON k.duration_class = c.duration_class
GROUP BY k.duration_class
