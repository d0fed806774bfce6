-- One-version cells of the declared families data and feature.
WITH s AS (
  SELECT DISTINCT put_id, row_key, column_name, value, version,
         CASE WHEN strpos(column_name, ':') > 0 THEN split_part(column_name, ':', 1) ELSE column_name END AS family,
         CASE WHEN strpos(column_name, ':') > 0 THEN substring(column_name, strpos(column_name, ':') + 1) ELSE '' END AS qualifier
  FROM feature_puts
)
SELECT row_key, family, qualifier, value, version
FROM s
WHERE family IN ('data', 'feature')
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, put_id DESC) = 1
