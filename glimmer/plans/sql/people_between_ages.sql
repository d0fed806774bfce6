-- Person lines with age strictly between 28 and 30, names upper-cased.
WITH f AS (
  SELECT line_id, string_split(line, ' ') AS parts FROM people_lines
), p AS (
  SELECT line_id, parts[1] AS id, parts[2] AS name, regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS age
  FROM f WHERE len(parts) >= 3
)
SELECT line_id, id, upper(name) AS name
FROM p
WHERE regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND CAST(age AS DECIMAL(38, 18)) > 28 AND CAST(age AS DECIMAL(38, 18)) < 30
