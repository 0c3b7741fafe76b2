-- Typed rows of the usable Monte Carlo lift lines.
WITH p AS (SELECT run, file_name, line_no, string_split(line, '|') AS f FROM lift_lines
           WHERE len(string_split(line, '|')) = 4 AND line <> ''),
t AS (SELECT run, file_name, line_no,
             CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS itr_idx,
             CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS exposed_response_rate,
             CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS nonexposed_response_rate,
             CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS lift
      FROM p)
SELECT * FROM t WHERE itr_idx IS NOT NULL AND exposed_response_rate IS NOT NULL
  AND nonexposed_response_rate IS NOT NULL AND lift IS NOT NULL
