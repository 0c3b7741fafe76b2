-- Weekly (Monday) visits, qualifying visits and households per market, with market names.
WITH v AS (SELECT DISTINCT * FROM visits)
SELECT v.market, CAST(date_trunc('week', CAST(v.visit_start AS DATE)) AS DATE) AS week_start, m.market_name,
       count(*) AS visits,
       count(*) FILTER (WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)) AS qualifying,
       count(DISTINCT household_id) AS households
FROM v LEFT JOIN markets m ON v.market = m.market_code
GROUP BY ALL
