-- Distinct households and lines per feed and market, with the market's name and region.
WITH s AS (
  SELECT feed, NULLIF(string_split(line, '|')[1], '') AS household_id,
         NULLIF(string_split(line, '|')[2], '') AS market
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
SELECT s.feed, s.market, m.market_name, m.region, count(DISTINCT s.household_id) AS households,
       count(*) AS lines
FROM s LEFT JOIN markets m ON s.market = m.market_code
WHERE s.household_id IS NOT NULL
GROUP BY s.feed, s.market, m.market_name, m.region
