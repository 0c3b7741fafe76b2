-- Hours from each household's first exposure to its first qualifying visit at or after it.
WITH span AS (
  SELECT household_id, min(fe) AS first_exposed FROM (
    SELECT NULLIF(string_split(line, '|')[1], '') AS household_id,
           CASE WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(string_split(line, '|')[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(string_split(line, '|')[3], '%Y-%m-%dT%H:%M:%SZ') END AS fe
    FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
  WHERE household_id IS NOT NULL GROUP BY household_id),
qv AS (SELECT household_id, timezone('UTC', visit_start) AS vs FROM visits
       WHERE visit_duration_minutes BETWEEN 30 AND 240 AND NOT isnan(visit_duration_minutes))
SELECT s.household_id, s.first_exposed, min(qv.vs) AS first_visit,
       (epoch_us(min(qv.vs)) - epoch_us(s.first_exposed)) / 3600000000.0 AS hours
FROM span s JOIN qv ON qv.household_id = s.household_id AND qv.vs >= s.first_exposed
WHERE s.first_exposed IS NOT NULL
GROUP BY s.household_id, s.first_exposed
