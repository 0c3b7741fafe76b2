-- Households with several universe rows and the attributes that differ between them.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
g AS (
  SELECT household_id, count(*) AS rows,
         count(DISTINCT estimated_hh_income) > 1 AS d1, count(DISTINCT home_property_type) > 1 AS d2,
         count(DISTINCT household_size) > 1 AS d3, count(DISTINCT number_adults) > 1 AS d4,
         count(DISTINCT number_children) > 1 AS d5, count(DISTINCT owner_renter) > 1 AS d6
  FROM u GROUP BY household_id HAVING count(*) > 1)
SELECT household_id, rows,
       list_filter(['estimated_hh_income', 'home_property_type', 'household_size', 'number_adults',
                    'number_children', 'owner_renter'],
                   lambda x, i: [d1, d2, d3, d4, d5, d6][i]) AS differing
FROM g
