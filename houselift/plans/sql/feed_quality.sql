-- Per feed: blank, short, long, well-formed and empty-field line counts.
WITH l AS (SELECT feed, line, len(string_split(line, '|')) AS n,
                  list_contains(string_split(line, '|'), '') AS has_empty
           FROM exposure_lines)
SELECT feed, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS blank,
       count(*) FILTER (WHERE line <> '' AND n < 4) AS too_few,
       count(*) FILTER (WHERE n > 4) AS too_many,
       count(*) FILTER (WHERE line = '' OR n <> 4) AS malformed,
       count(*) FILTER (WHERE line <> '' AND n = 4) AS well_formed,
       count(*) FILTER (WHERE line <> '' AND n = 4 AND has_empty) AS empty_field
FROM l GROUP BY feed
