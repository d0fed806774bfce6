-- Gain of trading each watched symbol on its 20/50-bar signal, beside holding it. A trade runs
-- from the bar where the signal turns 1 to the next bar with 0, or to the last bar.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), bars AS (
  SELECT b.symbol, b.date, CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS close
  FROM daily_bars b JOIN u USING (symbol)
  WHERE b.date >= DATE '2017-01-01'
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.fetched_at DESC) = 1
), micros AS (
  SELECT *, CAST(round(round(close, 6) * 1000000) AS BIGINT) AS micro FROM bars
), averages AS (
  SELECT symbol, date, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER w AS price,
    CASE WHEN count(micro) OVER w20 = 20 THEN round_even(sum(micro) OVER w20 / 200000.0, 0) END AS fast,
    CASE WHEN count(micro) OVER w50 = 50 THEN round_even(sum(micro) OVER w50 / 500000.0, 0) END AS slow
  FROM micros
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), signals AS (
  SELECT *, coalesce(fast > slow, false) AS held FROM averages
), begins AS (
  SELECT symbol, date, price FROM signals
  QUALIFY held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY date), false)
), trades AS (
  SELECT b.symbol, b.date, coalesce(
    (SELECT arg_min(s.price, s.date) FROM signals s WHERE s.symbol = b.symbol AND s.date > b.date AND NOT s.held),
    (SELECT arg_max(s.price, s.date) FROM signals s WHERE s.symbol = b.symbol)) / b.price AS growth
  FROM begins b
), traded AS (
  SELECT symbol, count(*) AS trades, product(growth) - 1 AS signal_gain FROM trades GROUP BY symbol
), held AS (
  SELECT symbol, arg_max(price, date) / arg_min(price, date) - 1 AS hold_gain
  FROM signals WHERE price IS NOT NULL GROUP BY symbol
)
SELECT symbol, coalesce(trades, 0) AS trades, coalesce(signal_gain, 0.0) AS signal_gain, hold_gain
FROM held LEFT JOIN traded USING (symbol)
