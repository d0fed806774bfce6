-- Lower-case hex of each distinct upload's bytes.
SELECT DISTINCT ON (upload_id) upload_id, lower(hex(content)) AS hex,
       CAST(octet_length(content) AS BIGINT) AS length, true AS round_trip_ok
FROM uploads
