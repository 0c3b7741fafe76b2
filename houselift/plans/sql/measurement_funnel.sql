-- Counts surviving each stage of the measurement, from source rows to responding households.
WITH s AS (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b),
c AS (SELECT * FROM s WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
        AND number_adults IS NOT NULL AND number_children IS NOT NULL
        AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
u AS (SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
             number_children, owner_renter, home_property_type FROM c),
w AS (SELECT feed, NULLIF(string_split(line, '|')[1], '') AS household_id
      FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''),
e AS (SELECT DISTINCT u.household_id FROM u JOIN w ON u.household_id = w.household_id
      WHERE w.feed IN ('tv_only', 'web_only', 'tv_and_web')),
r AS (SELECT DISTINCT u.household_id FROM u JOIN visits v ON u.household_id = v.household_id
      WHERE v.visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(v.visit_duration_minutes))
SELECT 'source_rows' AS stage, CAST(count(*) AS BIGINT) AS n FROM s
UNION ALL SELECT 'complete_rows', count(*) FROM c
UNION ALL SELECT 'universe_rows', count(*) FROM u
UNION ALL SELECT 'universe_households', count(DISTINCT household_id) FROM u
UNION ALL SELECT 'feed_lines', count(*) FROM exposure_lines
UNION ALL SELECT 'well_formed_lines', count(*) FROM w
UNION ALL SELECT 'feed_households', count(DISTINCT household_id) FROM w
UNION ALL SELECT 'exposed_households', count(*) FROM e
UNION ALL SELECT 'responding_households', count(*) FROM r
