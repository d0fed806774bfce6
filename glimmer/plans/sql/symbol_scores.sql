-- Per watched symbol: bullish days, annualised volatility of log returns,
-- failed flag, and the trend/stability score over all symbols.
WITH u AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol FROM watchlist
), bars AS (
  SELECT b.symbol, b.date, CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS close
  FROM daily_bars b JOIN u USING (symbol)
  WHERE b.date >= DATE '2017-01-01'
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.fetched_at DESC) = 1
), ma AS (
  SELECT *, CAST(round(round(close, 6) * 1000000) AS BIGINT) AS micro FROM bars
), sig AS (
  SELECT symbol, date, close,
    CASE WHEN count(*) OVER w20 = 20 AND count(micro) OVER w20 = 20
         THEN round_even(sum(micro) OVER w20 / 200000.0, 0) / 100 END AS ma20,
    CASE WHEN count(*) OVER w50 = 50 AND count(micro) OVER w50 = 50
         THEN round_even(sum(micro) OVER w50 / 500000.0, 0) / 100 END AS ma50,
    close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ratio
  FROM ma
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), per AS (
  SELECT symbol,
         count(*) FILTER (WHERE ma20 - ma50 > 0) AS bullish_days,
         sqrt(252 * var_samp(CASE WHEN ratio > 0 THEN ln(ratio) END)) AS volatility
  FROM sig GROUP BY symbol
), st AS (
  SELECT u.symbol, CAST(COALESCE(per.bullish_days, 0) AS BIGINT) AS bullish_days,
         COALESCE(per.volatility, 1.0) AS volatility, per.symbol IS NULL AS failed
  FROM u LEFT JOIN per USING (symbol)
), mx AS (SELECT max(bullish_days) AS md, max(volatility) AS mv FROM st)
SELECT symbol, bullish_days, volatility, failed,
       CASE WHEN md = 0 THEN 0.0 ELSE bullish_days / md END AS trend,
       1.0 - CASE WHEN mv = 0 THEN 0.0 ELSE volatility / mv END AS stability,
       ((CASE WHEN md = 0 THEN 0.0 ELSE bullish_days / md END)
        + 1.0 - CASE WHEN mv = 0 THEN 0.0 ELSE volatility / mv END) / 2 AS score
FROM st, mx
