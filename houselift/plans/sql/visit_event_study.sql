-- Weekly visit rates around each household's first exposure, each week compared with unexposed households on its own dates.
WITH u AS (
  SELECT DISTINCT household_id, estimated_hh_income, household_size, number_adults,
         number_children, owner_renter, home_property_type
  FROM (SELECT * FROM universe_a UNION ALL SELECT * FROM universe_b)
  WHERE estimated_hh_income IS NOT NULL AND household_size IS NOT NULL
    AND number_adults IS NOT NULL AND number_children IS NOT NULL
    AND owner_renter IS NOT NULL AND home_property_type IS NOT NULL),
h AS (SELECT DISTINCT household_id FROM u),
f AS (SELECT household_id, CAST(min(fe) AS DATE) AS start FROM (
    SELECT NULLIF(string_split(line, '|')[1], '') AS household_id,
           CASE WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%dT%H:%M:%SZ') END AS fe
    FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
  WHERE household_id IS NOT NULL GROUP BY household_id),
e AS (SELECT household_id, start FROM h JOIN f USING (household_id) WHERE start IS NOT NULL),
o AS (SELECT household_id FROM h WHERE household_id NOT IN (SELECT household_id FROM f)),
p AS (SELECT CAST(min(timezone('UTC', visit_start)) AS DATE) AS a, CAST(max(timezone('UTC', visit_start)) AS DATE) AS b FROM visits),
v AS (SELECT DISTINCT household_id, CAST(timezone('UTC', visit_start) AS DATE) AS day FROM visits
      WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes)),
w AS (SELECT household_id, CAST(k AS INT) AS week, start + CAST(7 * k AS INT) AS begin FROM e, range(-4, 9) r(k), p
      WHERE start + CAST(7 * k AS INT) >= a AND start + CAST(7 * k + 6 AS INT) <= b),
s AS (SELECT begin, (SELECT count(DISTINCT v.household_id) FROM v JOIN o USING (household_id) WHERE v.day BETWEEN begin AND begin + 6)
             / NULLIF((SELECT count(*) FROM o), 0) AS share
      FROM (SELECT DISTINCT begin FROM w)),
c AS (SELECT w.household_id, w.week, w.begin, max(CASE WHEN v.day IS NULL THEN 0 ELSE 1 END) AS came
      FROM w LEFT JOIN v ON v.household_id = w.household_id AND v.day BETWEEN w.begin AND w.begin + 6 GROUP BY ALL)
SELECT week, count(*) AS households, avg(came) AS visit_rate, avg(share) AS expected_rate, avg(came) - avg(share) AS difference
FROM c JOIN s USING (begin) GROUP BY week
