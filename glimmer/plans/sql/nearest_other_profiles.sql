-- For every valid current profile, the nearest other valid profile under the
-- floored variance of the difference (ties to the smaller key).
WITH cur AS (
  SELECT row_key, value FROM feature_puts WHERE column_name = 'data:feature'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put_id DESC) = 1
), p AS (
  SELECT row_key,
         list_transform(string_split(regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[\[\]\s]', '', 'g'), ','),
                        lambda x: TRY_CAST(x AS BIGINT)) AS v,
         regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]') AS ok
  FROM cur
), g AS (
  SELECT row_key, v FROM p
  WHERE ok AND len(v) = 30 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255))
), d AS (
  SELECT r.row_key, o.row_key AS nearest,
         list_transform(list_zip(o.v, r.v), lambda z: z[1] - z[2]) AS diff
  FROM g r JOIN g o ON r.row_key <> o.row_key
), s AS (
  SELECT row_key, nearest,
         CAST(list_sum(list_transform(diff, lambda x: floor(((x - floor(list_sum(diff) / 30.0)) ^ 2) / 30.0))) AS BIGINT) AS distance
  FROM d
)
SELECT row_key, nearest, distance FROM s
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY distance, nearest) = 1
