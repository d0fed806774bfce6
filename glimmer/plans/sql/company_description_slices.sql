-- Latest status-200 profile page of each watched symbol and the description cut out of it.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), pg AS (
  SELECT u.symbol, c.fetch_id, c.url, c.html, c.fetched_at
  FROM u JOIN company_pages c
    ON c.url = 'https://quotes.example.net/quote/' || u.symbol || '/profile?p=' || u.symbol
  WHERE c.status = 200
  QUALIFY row_number() OVER (PARTITION BY u.symbol ORDER BY c.fetched_at DESC, c.fetch_id DESC) = 1
), pos AS (
  SELECT *, strpos(html, 'Description<') AS m FROM pg
), cut AS (
  SELECT *, m + 69 AS start,
         CASE WHEN m > 0 THEN strpos(substring(html, m + 69), '</p>') ELSE 0 END AS rel
  FROM pos
)
SELECT symbol, fetch_id, url,
       CASE WHEN m > 0 AND rel > 0 THEN substring(html, start, rel - 1) END AS description,
       html
FROM cut
