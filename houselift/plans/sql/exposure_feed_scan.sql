-- Typed rows of the well-formed exposure lines (exactly four '|' fields); '' becomes NULL.
WITH p AS (SELECT feed, file_name, line_no, received_at, string_split(line, '|') AS f
           FROM exposure_lines WHERE len(string_split(line, '|')) = 4 AND line <> '')
SELECT feed, file_name, line_no, NULLIF(f[1], '') AS household_id, NULLIF(f[2], '') AS market,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(f[3], '%Y-%m-%dT%H:%M:%SZ') END AS first_exposed_ts,
       CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%SZ') END AS last_exposed_ts,
       received_at
FROM p
