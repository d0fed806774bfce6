-- For every watched symbol, the five others with the highest correlation of daily log returns
-- over at least 50 common dates on which both vary.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), bars AS (
  SELECT b.symbol, b.date, CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS close
  FROM daily_bars b JOIN u USING (symbol)
  WHERE b.date >= DATE '2017-01-01'
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.fetched_at DESC) = 1
), r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ratio FROM bars
), returns AS (
  SELECT symbol, date, ln(ratio) AS log_return FROM r WHERE ratio > 0
), pairs AS (
  SELECT a.symbol, b.symbol AS other, corr(a.log_return, b.log_return) AS correlation, count(*) AS days
  FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 50 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, other) AS INTEGER) AS rank,
       other, correlation, days
FROM pairs
QUALIFY rank <= 5
