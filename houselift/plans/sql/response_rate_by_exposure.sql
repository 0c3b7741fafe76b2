-- Response rates of exposed and unexposed universe rows.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
f AS (
  SELECT DISTINCT NULLIF(string_split(line, '|')[1], '') AS household_id
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '' AND feed IN ('tv_only', 'web_only', 'tv_and_web')),
r AS (
  SELECT DISTINCT household_id FROM visits
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)),
x AS (
  SELECT CASE WHEN f.household_id IS NULL THEN 0 ELSE 1 END AS exposed,
         CASE WHEN r.household_id IS NULL THEN 0 ELSE 1 END AS response
  FROM u LEFT JOIN f ON u.household_id = f.household_id LEFT JOIN r ON u.household_id = r.household_id)
SELECT CAST(exposed AS INT) AS exposed, count(*) AS rows, CAST(sum(response) AS BIGINT) AS responders,
       sum(response) / count(*) AS response_rate
FROM x GROUP BY exposed
