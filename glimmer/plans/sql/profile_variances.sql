-- Floored and exact variance of every valid current profile.
WITH cur AS (
  SELECT row_key, value FROM feature_puts WHERE column_name = 'data:feature'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put_id DESC) = 1
), p AS (
  SELECT row_key,
         list_transform(string_split(regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[\[\]\s]', '', 'g'), ','),
                        lambda x: TRY_CAST(x AS BIGINT)) AS v,
         regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]') AS ok
  FROM cur
), good AS (
  SELECT row_key, v FROM p
  WHERE ok AND len(v) = 30 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255))
)
SELECT row_key,
       CAST(list_sum(list_transform(v, lambda x: floor(((x - floor(list_sum(v) / 30.0)) ^ 2) / 30.0))) AS BIGINT) AS variance,
       (30 * list_sum(list_transform(v, lambda x: x * x)) - list_sum(v) * list_sum(v)) / 900.0 AS exact_variance
FROM good
