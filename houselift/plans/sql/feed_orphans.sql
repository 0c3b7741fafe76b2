-- Per feed: distinct feed households and those without a universe row.
WITH u AS (
  SELECT DISTINCT household_id
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
h AS (
  SELECT DISTINCT feed, NULLIF(string_split(line, '|')[1], '') AS household_id
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
SELECT feed, count(*) AS households,
       count(*) FILTER (WHERE u.household_id IS NULL) AS orphans,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE u.household_id IS NULL)) / count(*) END AS orphan_share
FROM h LEFT JOIN u USING (household_id)
WHERE h.household_id IS NOT NULL
GROUP BY feed
