-- Per feed and UTC day: households first reached that day and the running total.
WITH s AS (
  SELECT feed, NULLIF(string_split(line, '|')[1], '') AS household_id, string_split(line, '|')[3] AS a
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''),
t AS (
  SELECT feed, household_id,
    CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(a, '%Y-%m-%dT%H:%M:%SZ') END AS f
  FROM s WHERE household_id IS NOT NULL),
firsts AS (SELECT feed, household_id, CAST(min(f) AS DATE) AS day FROM t WHERE f IS NOT NULL GROUP BY ALL),
d AS (SELECT feed, day, count(*) AS new_households FROM firsts GROUP BY ALL)
SELECT feed, day, new_households,
       sum(new_households) OVER (PARTITION BY feed ORDER BY day) AS cumulative_households
FROM d
