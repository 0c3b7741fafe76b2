-- The campaign as known at the end of each week: every universe row judged anew from what had arrived by then.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
l AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week, NULLIF(string_split(line, '|')[1], '') AS household_id,
             len(string_split(line, '|')) = 4 AND line <> '' AS ok FROM exposure_lines),
v AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week, household_id,
             coalesce(visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes), false) AS ok FROM visits),
w AS (SELECT week FROM l UNION SELECT week FROM v),
e AS (SELECT household_id, min(week) AS week FROM l WHERE ok GROUP BY 1),
r AS (SELECT household_id, min(week) AS week FROM v WHERE ok GROUP BY 1),
s AS (SELECT w.week, coalesce(e.week <= w.week, false) AS exposed, CAST(coalesce(r.week <= w.week, false) AS INT) AS response
      FROM w CROSS JOIN u LEFT JOIN e ON e.household_id = u.household_id LEFT JOIN r ON r.household_id = u.household_id),
g AS (SELECT week, count(*) FILTER (WHERE exposed) AS exposed_rows, count(*) FILTER (WHERE NOT exposed) AS unexposed_rows,
             CAST(coalesce(sum(response) FILTER (WHERE exposed), 0) AS BIGINT) AS exposed_responders,
             CAST(coalesce(sum(response) FILTER (WHERE NOT exposed), 0) AS BIGINT) AS unexposed_responders,
             avg(response) FILTER (WHERE exposed) AS exposed_rate, avg(response) FILTER (WHERE NOT exposed) AS unexposed_rate
      FROM s GROUP BY week)
SELECT *, CASE WHEN unexposed_rate <> 0 THEN (exposed_rate - unexposed_rate) / unexposed_rate END AS lift FROM g
