-- Households found in two or more feeds, with their sorted feeds and universe membership.
WITH h AS (
  SELECT DISTINCT feed, NULLIF(string_split(line, '|')[1], '') AS household_id
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''),
m AS (SELECT household_id, list_sort(list(feed)) AS feeds FROM h WHERE household_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
u AS (
  SELECT DISTINCT household_id
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL)
SELECT m.household_id, m.feeds, CAST(CASE WHEN u.household_id IS NULL THEN 0 ELSE 1 END AS INT) AS in_universe
FROM m LEFT JOIN u USING (household_id)
