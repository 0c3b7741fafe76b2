-- Per delivered feed file: lines, well-formed lines, arrival times, lines later than seven days.
WITH t AS (
  SELECT feed, file_name, received_at, len(string_split(line, '|')) = 4 AND line <> '' AS ok,
         string_split(line, '|')[4] AS b
  FROM exposure_lines),
p AS (
  SELECT *, CASE WHEN ok AND regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b, '%Y-%m-%d %H:%M:%S')
                 WHEN ok AND regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(b, '%Y-%m-%dT%H:%M:%SZ') END AS l
  FROM t)
SELECT feed, file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS well_formed,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE ok AND l IS NOT NULL AND epoch_us(l) < epoch_us(received_at) - 7 * 86400000000) AS late_lines
FROM p GROUP BY feed, file_name
