"""Stock screening jobs: enrich the watch list's daily series, score, recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.operators import comovement, stocks
from glimmer.sources.prices import load_prices
from glimmer.workspace import write_table

ENRICHED_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "ma20", "ma50", "spread",
                    "signal", "description")


def kept_bars(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Adjusted bars of the universe: in the date range, latest fetch only."""
    symbols = stocks.universe(watchlist)
    return stocks.adjust_ohlc(stocks.latest_bars(bars, symbols))


def enrich(watchlist: DataFrame, bars: DataFrame, pages: DataFrame, work: str) -> DataFrame:
    """The enriched daily series of the watch list, written to ``work/enriched``.

    Adjusted prices, 20/50-bar moving averages, crossover signal and company
    description. Universe symbols without usable bars are written to
    ``work/failed_symbols``. The series is written with mode ``errorifexists``,
    so an existing data set is never overwritten.
    """
    symbols = stocks.universe(watchlist)
    adjusted = stocks.adjust_ohlc(stocks.latest_bars(bars, symbols))
    series = stocks.crossover_signal(stocks.moving_averages(adjusted))
    described = stocks.company_descriptions(symbols, pages).select("symbol", "description")
    enriched = series.join(described, "symbol", "left").select(*ENRICHED_COLUMNS)
    failed = symbols.join(adjusted.select("symbol"), "symbol", "left_anti")
    write_table(failed, f"{work}/failed_symbols")
    return write_table(enriched.repartition("symbol"), f"{work}/enriched",
                       sort_by=["symbol", "date"])


def score_symbols(enriched: DataFrame, watchlist: DataFrame, work: str) -> DataFrame:
    """Per-symbol statistics (kept in ``work/symbol_stats`` for reuse) and scores."""
    stats = stocks.symbol_statistics(enriched, stocks.universe(watchlist))
    stats = write_table(stats, f"{work}/symbol_stats")
    return stocks.scores(stats)


def recommend(enriched_path: str, watchlist: DataFrame, work: str, k: int = 5) -> DataFrame:
    """Read a written enriched series, score it and keep the ``k`` best symbols
    in ``work/recommendations``."""
    spark = watchlist.sparkSession
    enriched = spark.read.parquet(enriched_path)
    scored = score_symbols(enriched, watchlist, work)
    return write_table(stocks.recommend(scored, k), f"{work}/recommendations")


def returns(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Daily log return of every kept bar."""
    return stocks.log_returns(kept_bars(watchlist, bars)).select("symbol", "date", "log_return")


def descriptions(watchlist: DataFrame, pages: DataFrame) -> DataFrame:
    """Each watched company's latest profile page and its description."""
    return stocks.company_descriptions(stocks.universe(watchlist), pages)


def screen_price_files(price_folder: str, watchlist: DataFrame, first: str, last: str, work: str,
                       k: int = 5) -> DataFrame:
    """The ``k`` best symbols of each calendar year, from a folder of CSV price files.

    Only bars of listed symbols dated ``first`` to ``last`` are read. Each year is
    screened on its own: averages, returns and maxima start afresh. Listed symbols
    without bars in a year count as failed and are written to ``work/failed_symbols``;
    the result ``(year, rank, symbol, score)`` to ``work/recommendations``.
    """
    by = ("year",)
    symbols = stocks.universe(watchlist)
    bars = load_prices(watchlist.sparkSession, price_folder, symbols, first, last, fmt="csv")
    adjusted = stocks.adjust_ohlc(stocks.latest_bars(bars, symbols, first)).withColumn("year", F.year("date"))
    series = stocks.crossover_signal(stocks.moving_averages(adjusted, by=by))
    series = write_table(series.select("year", "symbol", "date", "close", "signal"), f"{work}/series")
    # Years are bounded by the calendar.
    listed = symbols.crossJoin(series.select("year").distinct())
    stats = write_table(stocks.symbol_statistics(series, listed, by), f"{work}/symbol_stats")
    write_table(stats.where("failed").select("year", "symbol"), f"{work}/failed_symbols")
    best = stocks.recommend_within(stocks.scores(stats, by), by, k)
    return write_table(best.select("year", "rank", "symbol", "score"), f"{work}/recommendations")


def backtest(watchlist: DataFrame, bars: DataFrame, work: str, k: int = 5) -> DataFrame:
    """What each month's ``k`` recommendations gained in the next month.

    The screening is replayed at every month's end from the bars up to that day.
    Returns ``(month, rank, symbol, score, gain, universe_gain)``; ``universe_gain`` is the
    mean gain of all listed symbols.
    """
    by = ("month",)
    series = stocks.crossover_signal(stocks.moving_averages(kept_bars(watchlist, bars)))
    known = write_table(stocks.month_end_statistics(series, stocks.universe(watchlist)), f"{work}/month_ends")
    stats = stocks.with_defaults(known.select("month", "symbol"), known.drop("gain"), by)
    best = stocks.recommend_within(stocks.scores(stats, by), by, k)
    universe_gain = known.groupBy("month").agg(F.avg("gain").alias("universe_gain"))
    return best.join(known.select("month", "symbol", "gain"), ["month", "symbol"]) \
        .join(universe_gain, "month").select("month", "rank", "symbol", "score", "gain", "universe_gain")


def backtest_signal(watchlist: DataFrame, bars: DataFrame, work: str) -> DataFrame:
    """``(symbol, trades, signal_gain, hold_gain)``: trading on the crossover signal against holding.

    ``signal_gain`` puts all trades of a symbol one after the other, ``hold_gain`` is its last
    price over its first, minus 1. Trading costs nothing. Symbols that never had a price are
    left out. The single trades are kept in ``work/trades``.
    """
    series = stocks.crossover_signal(stocks.moving_averages(kept_bars(watchlist, bars)))
    series = write_table(stocks.priced(series).select("symbol", "date", "price", "signal"), f"{work}/priced_series")
    trades = write_table(stocks.crossover_trades(series), f"{work}/trades")
    traded = trades.groupBy("symbol").agg(F.count("*").alias("trades"),
                                          (F.product(1 + F.coalesce("gain", F.lit(0.0))) - 1).alias("signal_gain"))
    held = series.where(F.col("price").isNotNull()).groupBy("symbol").agg(
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("hold_gain"))
    return held.join(traded, "symbol", "left").select(
        "symbol", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("signal_gain", F.lit(0.0)).alias("signal_gain"), "hold_gain")


def moving_alike(watchlist: DataFrame, bars: DataFrame, work: str, k: int = 5) -> DataFrame:
    """For every watched symbol, the ``k`` others whose daily returns are most correlated with its own."""
    return comovement.most_alike(returns(watchlist, bars), work, k)
