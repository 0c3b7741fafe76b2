-- Per feed: earliest first and latest last exposure, unreadable and reversed lines.
WITH s AS (
  SELECT feed, string_split(line, '|')[3] AS a, string_split(line, '|')[4] AS b
  FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''),
t AS (
  SELECT feed,
    CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(a, '%Y-%m-%dT%H:%M:%SZ') END AS f,
    CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(b, '%Y-%m-%dT%H:%M:%SZ') END AS l
  FROM s)
SELECT feed, count(*) AS lines, min(f) AS first_min, max(l) AS last_max,
       count(*) FILTER (WHERE f IS NULL OR l IS NULL) AS unparsed,
       count(*) FILTER (WHERE f IS NOT NULL AND l IS NOT NULL AND l < f) AS reversed,
       (epoch_us(max(l)) - epoch_us(min(f))) / 86400000000.0 AS span_days
FROM t GROUP BY feed
