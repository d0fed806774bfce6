-- Distinct data:feature puts whose value is not a valid 30-value profile.
WITH d AS (
  SELECT DISTINCT put_id, row_key, version, value FROM feature_puts WHERE column_name = 'data:feature'
), t AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS txt FROM d
), p AS (
  SELECT *,
         regexp_full_match(txt, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]') AS is_list,
         CASE WHEN regexp_replace(txt, '[\[\]\s]', '', 'g') = '' THEN []
              ELSE list_transform(string_split(regexp_replace(txt, '[\[\]\s]', '', 'g'), ','),
                                  lambda x: TRY_CAST(x AS BIGINT)) END AS nums
  FROM t
), r AS (
  SELECT put_id, row_key, version,
         CASE WHEN value IS NULL THEN 'null'
              WHEN NOT is_list THEN 'malformed'
              WHEN len(nums) <> 30 THEN 'length'
              WHEN NOT list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255)) THEN 'range'
         END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
