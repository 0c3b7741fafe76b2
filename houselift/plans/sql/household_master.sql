-- One record per household; each attribute takes its most frequent value, ties to the first source, then the smallest.
WITH d AS (
  SELECT DISTINCT source, household_id, CASE WHEN regexp_full_match(trim(estimated_hh_income), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(estimated_hh_income), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS estimated_hh_income, CASE WHEN regexp_full_match(trim(household_size), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(household_size), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS household_size, CASE WHEN regexp_full_match(trim(number_adults), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(number_adults), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_adults, CASE WHEN regexp_full_match(trim(number_children), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(number_children), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS number_children, NULLIF(translate(trim(owner_renter, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS owner_renter, NULLIF(translate(trim(home_property_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS home_property_type
  FROM (SELECT 1 AS source, * FROM universe_a UNION ALL BY NAME SELECT 2 AS source, * FROM universe_b)),
v_estimated_hh_income AS (SELECT household_id, estimated_hh_income, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, estimated_hh_income) AS place
  FROM (SELECT household_id, estimated_hh_income, count(*) AS n_rows, min(source) AS first_source FROM d WHERE estimated_hh_income IS NOT NULL GROUP BY 1, 2)),
v_household_size AS (SELECT household_id, household_size, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, household_size) AS place
  FROM (SELECT household_id, household_size, count(*) AS n_rows, min(source) AS first_source FROM d WHERE household_size IS NOT NULL GROUP BY 1, 2)),
v_number_adults AS (SELECT household_id, number_adults, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, number_adults) AS place
  FROM (SELECT household_id, number_adults, count(*) AS n_rows, min(source) AS first_source FROM d WHERE number_adults IS NOT NULL GROUP BY 1, 2)),
v_number_children AS (SELECT household_id, number_children, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, number_children) AS place
  FROM (SELECT household_id, number_children, count(*) AS n_rows, min(source) AS first_source FROM d WHERE number_children IS NOT NULL GROUP BY 1, 2)),
v_owner_renter AS (SELECT household_id, owner_renter, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, owner_renter COLLATE "C") AS place
  FROM (SELECT household_id, owner_renter, count(*) AS n_rows, min(source) AS first_source FROM d WHERE owner_renter IS NOT NULL GROUP BY 1, 2)),
v_home_property_type AS (SELECT household_id, home_property_type, count(*) OVER (PARTITION BY household_id) AS n,
        row_number() OVER (PARTITION BY household_id ORDER BY n_rows DESC, first_source, home_property_type COLLATE "C") AS place
  FROM (SELECT household_id, home_property_type, count(*) AS n_rows, min(source) AS first_source FROM d WHERE home_property_type IS NOT NULL GROUP BY 1, 2))
SELECT h.household_id, v_estimated_hh_income.estimated_hh_income, v_household_size.household_size, v_number_adults.number_adults, v_number_children.number_children, v_owner_renter.owner_renter, v_home_property_type.home_property_type,
       CAST(coalesce(v_estimated_hh_income.n, 0) > 1 AS BIGINT) + CAST(coalesce(v_household_size.n, 0) > 1 AS BIGINT) + CAST(coalesce(v_number_adults.n, 0) > 1 AS BIGINT) + CAST(coalesce(v_number_children.n, 0) > 1 AS BIGINT) + CAST(coalesce(v_owner_renter.n, 0) > 1 AS BIGINT) + CAST(coalesce(v_home_property_type.n, 0) > 1 AS BIGINT) AS conflicts
FROM (SELECT DISTINCT household_id FROM d) h
LEFT JOIN v_estimated_hh_income ON v_estimated_hh_income.household_id = h.household_id AND v_estimated_hh_income.place = 1
LEFT JOIN v_household_size ON v_household_size.household_id = h.household_id AND v_household_size.place = 1
LEFT JOIN v_number_adults ON v_number_adults.household_id = h.household_id AND v_number_adults.place = 1
LEFT JOIN v_number_children ON v_number_children.household_id = h.household_id AND v_number_children.place = 1
LEFT JOIN v_owner_renter ON v_owner_renter.household_id = h.household_id AND v_owner_renter.place = 1
LEFT JOIN v_home_property_type ON v_home_property_type.household_id = h.household_id AND v_home_property_type.place = 1
