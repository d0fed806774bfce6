-- Current profile of every stem: the data:feature put with the greatest
-- (version, put_id), parsed; invalid text gives feature NULL and valid false.
WITH cur AS (
  SELECT row_key, version, put_id, value
  FROM feature_puts
  WHERE column_name = 'data:feature'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put_id DESC) = 1
), t AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS txt FROM cur
), p AS (
  SELECT *,
         regexp_full_match(txt, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]') AS is_list,
         list_transform(string_split(regexp_replace(txt, '[\[\]\s]', '', 'g'), ','),
                        lambda x: TRY_CAST(x AS BIGINT)) AS nums
  FROM t
), v AS (
  SELECT *, COALESCE(value IS NOT NULL AND is_list AND len(nums) = 30
                     AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255)),
                     false) AS valid
  FROM p
)
SELECT row_key,
       CASE WHEN valid THEN list_transform(nums, lambda x: CAST(x AS INTEGER)) END AS feature,
       valid, version, put_id
FROM v
