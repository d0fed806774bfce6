-- Natural-log return of each kept bar's adjusted close against the previous kept bar.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), bars AS (
  SELECT b.symbol, b.date, CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS close
  FROM daily_bars b JOIN u USING (symbol)
  WHERE b.date >= DATE '2017-01-01'
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.fetched_at DESC) = 1
), r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ratio FROM bars
)
SELECT symbol, date, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return FROM r
