-- Exposed households and feed lines per market region and feed.
WITH s AS (
  SELECT feed, NULLIF(string_split(line, '|')[1], '') AS household_id,
         NULLIF(string_split(line, '|')[2], '') AS market
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
SELECT m.region, s.feed, count(DISTINCT s.household_id) AS households, count(*) AS lines
FROM s LEFT JOIN markets m ON s.market = m.market_code
WHERE s.household_id IS NOT NULL
GROUP BY m.region, s.feed
