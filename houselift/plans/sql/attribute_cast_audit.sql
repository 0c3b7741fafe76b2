-- Raw numeric attribute values that do not read cleanly as integers.
WITH s AS (
  SELECT 'universe_a' AS source, * FROM universe_a
  UNION ALL SELECT 'universe_b' AS source, * FROM universe_b),
l AS (
  SELECT source, 'estimated_hh_income' AS attribute, estimated_hh_income AS raw_value FROM s
  UNION ALL SELECT source, 'household_size', household_size FROM s
  UNION ALL SELECT source, 'number_adults', number_adults FROM s
  UNION ALL SELECT source, 'number_children', number_children FROM s),
t AS (
  SELECT source, attribute, raw_value,
         CASE WHEN regexp_full_match(trim(raw_value), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim(raw_value), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS typed_value
  FROM l WHERE raw_value IS NOT NULL)
SELECT source, attribute, raw_value, typed_value, count(*) AS rows
FROM t
WHERE typed_value IS NULL OR CAST(typed_value AS VARCHAR) <> raw_value
GROUP BY ALL
