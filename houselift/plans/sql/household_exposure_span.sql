-- Per exposed household: first and last exposure, distinct markets and feeds, lines.
WITH s AS (
  SELECT feed, NULLIF(string_split(line, '|')[1], '') AS household_id,
         NULLIF(string_split(line, '|')[2], '') AS market,
         string_split(line, '|')[3] AS a, string_split(line, '|')[4] AS b
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''),
t AS (
  SELECT feed, household_id, market,
    CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(a, '%Y-%m-%dT%H:%M:%SZ') END AS f,
    CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(b, '%Y-%m-%dT%H:%M:%SZ') END AS l
  FROM s WHERE household_id IS NOT NULL)
SELECT household_id, min(f) AS first_exposed, max(l) AS last_exposed,
       count(DISTINCT market) AS markets, count(DISTINCT feed) AS feeds, count(*) AS lines
FROM t GROUP BY household_id
