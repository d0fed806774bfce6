-- Stored profile for every accepted gallery file name; misses reported.
WITH cur AS (
  SELECT row_key, value FROM feature_puts WHERE column_name = 'data:feature'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put_id DESC) = 1
), p AS (
  SELECT row_key,
         list_transform(string_split(regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[\[\]\s]', '', 'g'), ','),
                        lambda x: TRY_CAST(x AS BIGINT)) AS v,
         regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]') AS ok
  FROM cur
), s AS (
  SELECT row_key,
         CASE WHEN ok AND len(v) = 30 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255))
              THEN list_transform(v, lambda x: CAST(x AS INTEGER)) END AS feature
  FROM p
), names AS (
  SELECT DISTINCT name FROM photo_files WHERE regexp_full_match(name, '[0-9A-Za-z_]*\.jpg')
)
SELECT n.name, s.row_key IS NOT NULL AS found, s.feature
FROM names n LEFT JOIN s ON s.row_key = split_part(n.name, '.', 1)
