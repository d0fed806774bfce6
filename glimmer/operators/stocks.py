"""Stock screening: adjusted bars, moving-average crossover, volatility, scores.

All steps are built-in expressions. Series are windowed per symbol in date
order (one symbol's history is at most a few thousand bars, so a symbol never
overloads a task); statistics are per-symbol aggregates; the cross-symbol
maxima are one global aggregate row joined back to every symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glimmer.functions.text import extract_between

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
START_DATE = "2017-01-01"
MOVING_WINDOWS = (20, 50)
TRADING_DAYS = 252
PROFILE_URL = "https://quotes.example.net/quote/{symbol}/profile?p={symbol}"
DESCRIPTION_MARKER = "Description<"
DESCRIPTION_OFFSET = 69
DESCRIPTION_END = "</p>"
FAILED_VOLATILITY = 1.0


def clean_symbol(symbol: Column) -> Column:
    """Ticker as typed to canonical form: surrounding spaces and tabs removed,
    upper case."""
    return F.upper(F.regexp_replace(symbol, r"^[ \t]+|[ \t]+$", ""))


def universe(watchlist: DataFrame) -> DataFrame:
    """Distinct canonical symbols of the watch list."""
    return watchlist.select(clean_symbol(F.col("symbol")).alias("symbol")) \
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def _no_nan(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def latest_bars(bars: DataFrame, symbols: DataFrame, start: str = START_DATE) -> DataFrame:
    """Bars of the given symbols from ``start`` on; per (symbol, date) only the
    latest fetch, NaN read as NULL. Repeated rows collapse."""
    kept = bars.where(F.col("date") >= F.lit(start).cast("date")) \
        .join(symbols, "symbol", "left_semi")
    best = F.max(F.struct("fetched_at", *[_no_nan(c) for c in PRICE_COLUMNS])).alias("best")
    return kept.groupBy("symbol", "date").agg(best) \
        .select("symbol", "date", *[F.col(f"best.{c}").alias(c) for c in PRICE_COLUMNS])


def adjust_ohlc(bars: DataFrame) -> DataFrame:
    """Open, high and low scaled by ``adj_close / close`` (multiplied first, NULL
    when close is 0 or a value is missing); close becomes ``adj_close``."""
    def scaled(c: str) -> Column:
        return F.try_divide(F.col(c) * F.col("adj_close"), F.col("close")).alias(c)
    return bars.select("symbol", "date", scaled("open"), scaled("high"), scaled("low"),
                       F.col("adj_close").alias("close"))


def moving_averages(bars: DataFrame, windows: tuple[int, ...] = MOVING_WINDOWS,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ma<n>``: mean of the last ``n`` closes (rows, not days), each close
    rounded to 6 decimals and the mean rounded half to even to 2 decimals.
    NULL until ``n`` bars exist or when one of them is NULL. Each value of the
    columns ``by`` (such as a year) starts a series of its own.

    The sum runs over integer micro-units, so the result does not depend on
    floating-point summation order.
    """
    micro = F.round(F.round(F.col("close"), 6) * F.lit(1_000_000)).cast("bigint")
    out = bars.withColumn("_micro", micro)
    order = Window.partitionBy(*by, "symbol").orderBy("date")
    for n in windows:
        frame = order.rowsBetween(1 - n, 0)
        full = (F.count(F.lit(1)).over(frame) == n) & (F.count("_micro").over(frame) == n)
        mean = F.rint(F.sum("_micro").over(frame) / F.lit(n * 10_000)) / F.lit(100.0)
        out = out.withColumn(f"ma{n}", F.when(full, mean))
    return out.drop("_micro")


def crossover_signal(df: DataFrame, fast: str = "ma20", slow: str = "ma50") -> DataFrame:
    """``spread = fast - slow``; ``signal`` 1.0 when the spread is positive,
    else 0.0 (also when it is NULL)."""
    return df.withColumn("spread", F.col(fast) - F.col(slow)) \
        .withColumn("signal", F.when(F.col("spread") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def log_returns(bars: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``log_return = ln(close / previous close)`` per symbol; NULL on the
    first bar, on missing closes and for non-positive ratios."""
    prev = F.lag("close").over(Window.partitionBy(*by, "symbol").orderBy("date"))
    ratio = F.try_divide(F.col("close"), prev)
    return bars.withColumn("log_return", F.when(ratio > 0, F.ln(ratio)))


def profile_url(symbol: Column, template: str = PROFILE_URL) -> Column:
    """The profile address of a symbol (the symbol appears twice)."""
    head, middle, tail = template.split("{symbol}")
    return F.concat(F.lit(head), symbol, F.lit(middle), symbol, F.lit(tail))


def company_descriptions(symbols: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest status-200 page at each symbol's profile address, and the
    description cut out of it: ``(symbol, fetch_id, url, description, html)``.

    The page is picked by its time before its text is read, so only the picked pages
    are shuffled whole. ``fetch_id`` is unique."""
    wanted = symbols.select("symbol", profile_url(F.col("symbol")).alias("url"))
    ok = pages.where(F.col("status") == 200)
    best = F.max(F.struct("fetched_at", "fetch_id", "url")).alias("best")
    picked = ok.select("url", "fetched_at", "fetch_id").join(wanted, "url").groupBy("symbol").agg(best) \
        .select("symbol", "best.fetch_id", "best.url")
    latest = picked.join(ok.select("fetch_id", "html"), "fetch_id")
    desc = extract_between(F.col("html"), DESCRIPTION_MARKER, DESCRIPTION_OFFSET, DESCRIPTION_END)
    return latest.select("symbol", "fetch_id", "url", desc.alias("description"), "html")


def with_defaults(symbols: DataFrame, stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``symbols`` with its statistics; failed symbols (no bars) and
    NULL volatility take the defaults 0 and 1.0."""
    return symbols.join(stats, [*by, "symbol"], "left").select(
        *by, "symbol",
        F.coalesce("bullish_days", F.lit(0)).cast("bigint").alias("bullish_days"),
        F.coalesce("volatility", F.lit(FAILED_VOLATILITY)).alias("volatility"),
        F.col("bullish_days").isNull().alias("failed"),
    )


def annualized(variance: Column) -> Column:
    """Yearly volatility from the variance of daily log returns."""
    return F.sqrt(F.lit(float(TRADING_DAYS)) * variance)


def symbol_statistics(enriched: DataFrame, symbols: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per universe symbol: ``bullish_days`` (days with signal 1), annualised
    ``volatility`` of log returns (sample variance) and ``failed`` (no bars)."""
    returns = log_returns(enriched.select(*by, "symbol", "date", "close", "signal"), by)
    stats = returns.groupBy(*by, "symbol").agg(
        F.count_if(F.col("signal") == 1.0).alias("bullish_days"),
        annualized(F.var_samp("log_return")).alias("volatility"),
    )
    return with_defaults(symbols, stats, by)


def scores(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``trend = bullish_days / max``, ``stability = 1 - volatility / max``
    (a ratio over a zero maximum is 0) and ``score = (trend + stability) / 2``.
    The maxima are taken within each value of ``by``."""
    maxima = stats.groupBy(*by).agg(F.max("bullish_days").alias("_max_days"),
                                    F.max("volatility").alias("_max_vol"))
    # Without ``by`` the aggregate is exactly one row.
    joined = stats.join(maxima, list(by)) if by else stats.crossJoin(F.broadcast(maxima))
    trend = F.coalesce(F.try_divide(F.col("bullish_days").cast("double"), F.col("_max_days")),
                       F.lit(0.0))
    stability = F.lit(1.0) - F.coalesce(F.try_divide(F.col("volatility"), F.col("_max_vol")),
                                        F.lit(0.0))
    return joined.select(*by, "symbol", "bullish_days", "volatility", "failed",
                         trend.alias("trend"), stability.alias("stability")) \
        .withColumn("score", (F.col("trend") + F.col("stability")) / F.lit(2.0))


def recommend(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores, ties to the smaller symbol: ``(rank, symbol, score)``."""
    top = scored.orderBy(F.desc("score"), F.asc("symbol")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("score"), F.asc("symbol"))).cast("int"))
    return ranked.select("rank", "symbol", "score")


def recommend_within(scored: DataFrame, by: tuple[str, ...], k: int = 5) -> DataFrame:
    """As :func:`recommend` within each value of ``by``; keeps all columns of ``scored``."""
    best = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc("symbol"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def month_end_statistics(series: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per calendar month with a bar and per symbol, what was known at the month's end.

    ``series`` holds ``(symbol, date, close, signal)``. Statistics run over all bars up
    to that day and carry over months without bars. ``gain`` is the last close of the
    next calendar month over the last close so far, minus 1; NULL when either is missing
    or the divisor is not positive.
    """
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = log_returns(series).select(
        "symbol", "date", F.trunc("date", "month").alias("month"), "close",
        F.count_if(F.col("signal") == 1.0).over(so_far).alias("bullish_days"),
        annualized(F.var_samp("log_return").over(so_far)).alias("volatility"))
    monthly = daily.groupBy("symbol", "month").agg(
        F.max(F.struct("date", "bullish_days", "volatility")).alias("known"),
        F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close"))).alias("priced"))
    following = monthly.select("symbol", F.add_months("month", -1).alias("month"),
                               F.col("priced.close").alias("next_close"))
    # Months are bounded by the calendar, not by the number of bars.
    grid = symbols.crossJoin(monthly.select("month").distinct())
    carried = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(monthly, ["symbol", "month"], "left").select(
        "symbol", "month", F.last("known", ignorenulls=True).over(carried).alias("known"),
        F.last("priced", ignorenulls=True).over(carried).alias("priced"))
    gain = F.when(F.col("priced.close") > 0, F.col("next_close") / F.col("priced.close") - 1)
    return known.join(following, ["symbol", "month"], "left").select(
        "month", "symbol", "known.bullish_days", "known.volatility", gain.alias("gain"))


def crossover_trades(series: DataFrame) -> DataFrame:
    """``(symbol, trade, begins, ends, gain)``: what following the signal would have traded.

    ``series`` holds ``(symbol, date, price, signal)`` with one row per bar. A trade begins
    where the signal turns 1 and ends at the next bar without it, or at the symbol's last bar.
    ``gain`` is the price at its end over the price at its begin, minus 1; NULL if there was no price yet.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    held = F.col("signal") == 1.0
    before = F.coalesce(F.lag(held).over(order), F.lit(False))
    marked = series.select("symbol", "date", "price", held.alias("held"), before.alias("before"))
    numbered = marked.withColumn("trade", F.count_if(F.col("held") & ~F.col("before")).over(order))
    return numbered.where(F.col("held") | F.col("before")).groupBy("symbol", "trade").agg(
        F.min("date").alias("begins"), F.max("date").alias("ends"),
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("gain"))


def priced(series: DataFrame) -> DataFrame:
    """Adds ``price``: the symbol's last close above 0 up to and including the bar."""
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("price", F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(so_far))
