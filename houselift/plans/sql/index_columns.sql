-- Frequency index of each attribute level over the typed, complete, distinct model rows.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
f AS (
  SELECT DISTINCT NULLIF(string_split(line, '|')[1], '') AS household_id
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '' AND feed = 'web_only'),
t AS (
  SELECT DISTINCT u.household_id,
    CASE WHEN regexp_full_match(trim(estimated_hh_income), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(estimated_hh_income), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS estimated_hh_income,
    CASE WHEN regexp_full_match(trim(household_size), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(household_size), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS household_size,
    CASE WHEN regexp_full_match(trim(number_adults), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(number_adults), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_adults,
    CASE WHEN regexp_full_match(trim(number_children), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(number_children), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_children,
    owner_renter, home_property_type,
    CASE WHEN f.household_id IS NULL THEN 0 ELSE 1 END AS web_only
  FROM u LEFT JOIN f ON u.household_id = f.household_id),
m AS (SELECT * FROM t WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
      AND number_adults IS NOT NULL AND number_children IS NOT NULL),
l AS (
  SELECT 'estimated_hh_income' AS attribute, CAST(estimated_hh_income AS VARCHAR) AS level FROM m
  UNION ALL SELECT 'household_size', CAST(household_size AS VARCHAR) FROM m
  UNION ALL SELECT 'number_adults', CAST(number_adults AS VARCHAR) FROM m
  UNION ALL SELECT 'number_children', CAST(number_children AS VARCHAR) FROM m
  UNION ALL SELECT 'owner_renter', owner_renter FROM m
  UNION ALL SELECT 'home_property_type', home_property_type FROM m),
c AS (SELECT attribute, level, count(*) AS rows FROM l GROUP BY ALL)
SELECT attribute, level, rows,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY rows DESC, level COLLATE "C") - 1 AS INT) AS level_index
FROM c
