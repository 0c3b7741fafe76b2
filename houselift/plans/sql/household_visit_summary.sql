-- Visit totals for every distinct universe household.
WITH u AS (
  SELECT DISTINCT household_id
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
v AS (
  SELECT household_id, count(*) AS visits,
         count(*) FILTER (WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)) AS qualifying,
         sum(visit_duration_minutes) FILTER (WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)) AS qualifying_minutes,
         min(visit_start) AS first_visit, max(visit_start) AS last_visit
  FROM (SELECT DISTINCT * FROM visits) GROUP BY household_id)
SELECT u.household_id, coalesce(v.visits, 0) AS visits, coalesce(v.qualifying, 0) AS qualifying,
       coalesce(v.qualifying_minutes, 0.0) AS qualifying_minutes, v.first_visit, v.last_visit
FROM u LEFT JOIN v USING (household_id)
