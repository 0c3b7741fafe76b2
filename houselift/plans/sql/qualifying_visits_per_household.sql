-- Households per number of qualifying visits.
WITH q AS (
  SELECT household_id, count(*) AS qualifying_visits
  FROM (SELECT DISTINCT * FROM visits)
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)
  GROUP BY household_id)
SELECT qualifying_visits, count(*) AS households FROM q GROUP BY qualifying_visits
