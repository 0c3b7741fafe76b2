-- Distinct households and well-formed lines per exposure feed.
SELECT feed, count(DISTINCT NULLIF(string_split(line, '|')[1], '')) AS households,
       count(*) AS lines
FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> ''
GROUP BY feed
