-- One blob per accepted file name: the greatest path wins a collision.
SELECT split_part(name, '.', 1) AS row_key, 'jpg' AS ext, path, content
FROM photo_files
WHERE regexp_full_match(name, '[0-9A-Za-z_]*\.jpg')
QUALIFY row_number() OVER (PARTITION BY split_part(name, '.', 1) ORDER BY path DESC) = 1
