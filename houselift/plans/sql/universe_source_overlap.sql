-- Households in the first source only, the second only, or both, and how many reach the universe.
WITH a AS (SELECT DISTINCT household_id FROM universe_a),
b AS (SELECT DISTINCT household_id FROM universe_b),
u AS (
  SELECT DISTINCT household_id
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
m AS (
  SELECT coalesce(a.household_id, b.household_id) AS household_id,
         CASE WHEN b.household_id IS NULL THEN 'a_only'
              WHEN a.household_id IS NULL THEN 'b_only' ELSE 'both' END AS membership
  FROM a FULL OUTER JOIN b ON a.household_id = b.household_id),
k AS (SELECT * FROM (VALUES ('a_only'), ('b_only'), ('both')) t(membership))
SELECT k.membership, count(m.household_id) AS households, count(u.household_id) AS in_universe
FROM k LEFT JOIN m ON k.membership = m.membership LEFT JOIN u ON m.household_id = u.household_id
GROUP BY k.membership
