-- Rows and distinct households per source, attribute and raw value (NULL included).
WITH s AS (
  SELECT 'universe_a' AS source, * FROM universe_a
  UNION ALL SELECT 'universe_b' AS source, * FROM universe_b),
l AS (
  SELECT source, household_id, 'estimated_hh_income' AS attribute, estimated_hh_income AS value FROM s
  UNION ALL SELECT source, household_id, 'household_size', household_size FROM s
  UNION ALL SELECT source, household_id, 'number_adults', number_adults FROM s
  UNION ALL SELECT source, household_id, 'number_children', number_children FROM s
  UNION ALL SELECT source, household_id, 'owner_renter', owner_renter FROM s
  UNION ALL SELECT source, household_id, 'home_property_type', home_property_type FROM s)
SELECT source, attribute, value, count(*) AS rows, count(DISTINCT household_id) AS households
FROM l GROUP BY source, attribute, value
