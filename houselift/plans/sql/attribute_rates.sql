-- Rows, exposure, web exposure and response rates per attribute level.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
f AS (
  SELECT NULLIF(string_split(line, '|')[1], '') AS household_id,
         max(CASE WHEN feed = 'tv_only' THEN 1 ELSE 0 END) AS tv_only,
         max(CASE WHEN feed = 'web_only' THEN 1 ELSE 0 END) AS web_only,
         max(CASE WHEN feed = 'tv_and_web' THEN 1 ELSE 0 END) AS tv_and_web
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''
  GROUP BY 1),
resp AS (SELECT DISTINCT household_id, 1 AS r FROM visits
  WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)),
lab AS (
  SELECT u.household_id,
         CASE WHEN regexp_full_match(trim(u.estimated_hh_income), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(u.estimated_hh_income), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS estimated_hh_income,
         CASE WHEN regexp_full_match(trim(u.household_size), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(u.household_size), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS household_size,
         CASE WHEN regexp_full_match(trim(u.number_adults), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(u.number_adults), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_adults,
         CASE WHEN regexp_full_match(trim(u.number_children), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(u.number_children), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_children,
         u.owner_renter, u.home_property_type,
         coalesce(f.tv_only, 0) AS tv_only, coalesce(f.web_only, 0) AS web_only,
         coalesce(f.tv_and_web, 0) AS tv_and_web,
         greatest(coalesce(f.tv_only, 0), coalesce(f.web_only, 0), coalesce(f.tv_and_web, 0)) AS exposed,
         coalesce(resp.r, 0) AS response
  FROM u LEFT JOIN f ON u.household_id = f.household_id LEFT JOIN resp ON u.household_id = resp.household_id),
l AS (
  SELECT 'estimated_hh_income' AS attribute, CAST(estimated_hh_income AS VARCHAR) AS level, exposed, web_only, response FROM lab
  UNION ALL SELECT 'household_size', CAST(household_size AS VARCHAR), exposed, web_only, response FROM lab
  UNION ALL SELECT 'number_adults', CAST(number_adults AS VARCHAR), exposed, web_only, response FROM lab
  UNION ALL SELECT 'number_children', CAST(number_children AS VARCHAR), exposed, web_only, response FROM lab
  UNION ALL SELECT 'owner_renter', owner_renter, exposed, web_only, response FROM lab
  UNION ALL SELECT 'home_property_type', home_property_type, exposed, web_only, response FROM lab)
SELECT attribute, level, count(*) AS rows, avg(exposed) AS exposed_rate, avg(web_only) AS web_rate,
       avg(response) AS response_rate
FROM l GROUP BY attribute, level
