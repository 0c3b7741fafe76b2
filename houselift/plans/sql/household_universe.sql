-- Distinct complete rows of both demographic sources.
SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
       number_children, owner_renter, home_property_type
FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
  AND number_adults IS NOT NULL AND number_children IS NOT NULL
  AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL
