-- Response rates counting only qualifying visits at or after exposure start.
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
span AS (
  SELECT household_id, min(fe) AS first_exposed FROM (
    SELECT NULLIF(string_split(line, '|')[1], '') AS household_id,
           CASE WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%dT%H:%M:%SZ') END AS fe
    FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
  WHERE household_id IS NOT NULL GROUP BY household_id),
start AS (SELECT min(first_exposed) AS campaign_start FROM span),
lv AS (SELECT household_id, max(timezone('UTC', visit_start)) AS latest FROM visits
       WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes) GROUP BY 1),
x AS (SELECT lab.exposed,
             CASE WHEN lv.latest >= CASE WHEN lab.exposed = 1 AND span.first_exposed IS NOT NULL THEN span.first_exposed
                                         ELSE (SELECT campaign_start FROM start) END THEN 1 ELSE 0 END AS post
      FROM lab LEFT JOIN span USING (household_id) LEFT JOIN lv USING (household_id)),
g AS (SELECT exposed, count(*) AS rows, CAST(sum(post) AS BIGINT) AS responders, sum(post) / count(*) AS response_rate FROM x GROUP BY 1),
r AS (SELECT max(response_rate) FILTER (WHERE exposed = 1) AS e, max(response_rate) FILTER (WHERE exposed = 0) AS n FROM g)
SELECT CAST(exposed AS INT) AS exposed, rows, responders, response_rate,
       CASE WHEN (SELECT n FROM r) <> 0 THEN ((SELECT e FROM r) - (SELECT n FROM r)) / (SELECT n FROM r) END AS lift
FROM g
