-- The ten households with most qualifying visits and their share.
WITH q AS (
  SELECT household_id, count(*) AS qualifying_visits
  FROM (SELECT DISTINCT * FROM visits)
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)
  GROUP BY household_id)
SELECT CAST(row_number() OVER (ORDER BY qualifying_visits DESC, household_id) AS INT) AS rank,
       household_id, qualifying_visits,
       qualifying_visits / sum(qualifying_visits) OVER () AS share
FROM q ORDER BY rank LIMIT 10
