-- Enriched daily series of the watch list: adjusted prices, 20/50-bar means of
-- the adjusted close (closes rounded to 6 places, means half to even to 2),
-- crossover signal and company description.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), bars AS (
  SELECT b.symbol, b.date,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close
  FROM daily_bars b JOIN u USING (symbol)
  WHERE b.date >= DATE '2017-01-01'
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.fetched_at DESC) = 1
), adj AS (
  SELECT symbol, date,
         CASE WHEN close <> 0 THEN open * adj_close / close END AS open,
         CASE WHEN close <> 0 THEN high * adj_close / close END AS high,
         CASE WHEN close <> 0 THEN low * adj_close / close END AS low,
         adj_close AS close,
         CAST(round(round(adj_close, 6) * 1000000) AS BIGINT) AS micro
  FROM bars
), ma AS (
  SELECT *,
    CASE WHEN count(*) OVER w20 = 20 AND count(micro) OVER w20 = 20
         THEN round_even(sum(micro) OVER w20 / 200000.0, 0) / 100 END AS ma20,
    CASE WHEN count(*) OVER w50 = 50 AND count(micro) OVER w50 = 50
         THEN round_even(sum(micro) OVER w50 / 500000.0, 0) / 100 END AS ma50
  FROM adj
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), pg AS (
  SELECT u.symbol, c.html
  FROM u JOIN company_pages c
    ON c.url = 'https://quotes.example.net/quote/' || u.symbol || '/profile?p=' || u.symbol
  WHERE c.status = 200
  QUALIFY row_number() OVER (PARTITION BY u.symbol ORDER BY c.fetched_at DESC, c.fetch_id DESC) = 1
), d AS (
  SELECT symbol,
         CASE WHEN strpos(html, 'Description<') > 0
                   AND strpos(substring(html, strpos(html, 'Description<') + 69), '</p>') > 0
              THEN substring(html, strpos(html, 'Description<') + 69,
                             strpos(substring(html, strpos(html, 'Description<') + 69), '</p>') - 1)
         END AS description
  FROM pg
)
SELECT ma.symbol, date, open, high, low, close, ma20, ma50, ma20 - ma50 AS spread,
       CASE WHEN ma20 - ma50 > 0 THEN 1.0 ELSE 0.0 END AS signal, d.description
FROM ma LEFT JOIN d USING (symbol)
