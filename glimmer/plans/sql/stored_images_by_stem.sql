-- Stored bytes for every stem with feature writes; the greatest path wins a name collision.
WITH blobs AS (
  SELECT split_part(name, '.', 1) AS row_key, content
  FROM photo_files
  WHERE regexp_full_match(name, '[0-9A-Za-z_]*\.jpg')
  QUALIFY row_number() OVER (PARTITION BY split_part(name, '.', 1) ORDER BY path DESC) = 1
), stems AS (SELECT DISTINCT row_key FROM feature_puts)
SELECT s.row_key, b.row_key IS NOT NULL AS found, b.content
FROM stems s LEFT JOIN blobs b ON s.row_key = b.row_key
