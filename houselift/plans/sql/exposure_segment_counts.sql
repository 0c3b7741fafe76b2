-- Universe rows and households per combination of feed flags.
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
x AS (
  SELECT u.household_id, coalesce(f.tv_only, 0) AS tv_only, coalesce(f.web_only, 0) AS web_only,
         coalesce(f.tv_and_web, 0) AS tv_and_web
  FROM u LEFT JOIN f ON u.household_id = f.household_id)
SELECT CAST(tv_only AS INT) AS tv_only, CAST(web_only AS INT) AS web_only,
       CAST(tv_and_web AS INT) AS tv_and_web,
       CAST(greatest(tv_only, web_only, tv_and_web) AS INT) AS exposed,
       count(*) AS rows, count(DISTINCT household_id) AS households
FROM x GROUP BY tv_only, web_only, tv_and_web
