"""Which series move alike: correlations of daily returns, compared block by block.

Every symbol must be compared with every other, since nothing rules a pair out beforehand.
Symbols are dealt into blocks of bounded size; a task takes two blocks, gets the
correlations of all their pairs from a few matrix products, and passes on only the
best of each symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glimmer.workspace import ship_package, write_table

MIN_DAYS = 50
BLOCK_SYMBOLS = 256
#: Correlations that agree to this many decimals count as ties.
TIE_DECIMALS = 12


def correlations(left: np.ndarray, right: np.ndarray, min_days: int = MIN_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of every row of ``left`` with every row of ``right``.

    Columns are days, NaN where a series has no value. The correlation is NaN for pairs
    with fewer than ``min_days`` common days, or where one side doesn't vary on them.
    """
    has_left, has_right = (~np.isnan(x) for x in (left, right))
    x, y = np.where(has_left, left, 0.0), np.where(has_right, right, 0.0)
    in_left, in_right = has_left.astype(np.float64), has_right.astype(np.float64)
    days = in_left @ in_right.T
    n = np.maximum(days, 1)
    mean_x, mean_y = x @ in_right.T / n, in_left @ y.T / n
    square_x, square_y = (x * x) @ in_right.T / n, in_left @ (y * y).T / n
    spread_x, spread_y = square_x - mean_x**2, square_y - mean_y**2
    # rounding hides whether a spread this small is really none, so these pairs are done one by one
    unclear = (spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T / n - mean_x * mean_y) / np.sqrt(spread_x * spread_y)
    enough = days >= min_days
    for i, j in zip(*np.nonzero(unclear & enough)):
        both = has_left[i] & has_right[j]
        a, b = left[i, both], right[j, both]
        varied = np.ptp(a) > 0 and np.ptp(b) > 0
        found[i, j] = np.corrcoef(a, b)[0, 1] if varied else np.nan
    return days.astype(np.int64), np.where(enough, np.clip(found, -1, 1), np.nan)


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    values = np.full((len(rows), len(days)), np.nan)
    for i, (own, returns) in enumerate(zip(rows["days"], rows["returns"])):
        values[i, np.searchsorted(days, own)] = returns
    return values


def _best(symbols: np.ndarray, others: np.ndarray, days: np.ndarray, found: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best columns of each row; columns are in the order that breaks ties."""
    order = np.argsort(np.where(np.isnan(found), np.inf, -np.round(found, TIE_DECIMALS)), axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(symbols)), order.shape[1])
    columns = order.ravel()
    kept = ~np.isnan(found[rows, columns])
    rows, columns = rows[kept], columns[kept]
    return pd.DataFrame({"symbol": symbols[rows], "other": others[columns], "correlation": found[rows, columns],
                         "days": days[rows, columns]})


def most_alike(returns: DataFrame, work: str, k: int = 5, min_days: int = MIN_DAYS,
               block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """``(symbol, rank, other, correlation, days)``: the ``k`` series that move most like each one.

    ``returns`` holds ``(symbol, date, log_return)`` with unique dates per symbol; NULL
    returns are passed over. Two series are compared over their common ``days``. Ties go
    to the smaller symbol. A symbol without comparable others has no row. A series is as
    long as its calendar, so it fits one row; the series are kept in ``work/return_series``.
    """
    day = F.struct(F.unix_date("date").alias("day"), "log_return")
    series = returns.where(F.col("log_return").isNotNull()).groupBy("symbol") \
        .agg(F.array_sort(F.collect_list(day)).alias("days")) \
        .select("symbol", F.col("days.day").alias("days"), F.col("days.log_return").alias("returns"))
    series = write_table(series, f"{work}/return_series")
    blocks = max(1, -(-series.count() // block_symbols))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    # each pair of blocks meets once, whichever of the two a symbol lies in
    dealt = series.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("first", F.least("own", "met")).withColumn("second", F.greatest("own", "met"))

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        calendar = np.unique(np.concatenate(rows["days"].to_list()))
        left, right = (rows[rows["own"] == block] for block in key)
        names = [side["symbol"].to_numpy(object) for side in (left, right)]
        if not len(left) or not len(right):
            return pd.DataFrame({"symbol": [], "other": [], "correlation": [], "days": []})
        days, found = correlations(_matrix(left, calendar), _matrix(right, calendar), min_days)
        if key[0] == key[1]:
            upper = np.triu(np.ones(found.shape, bool), 1)
            found = np.where(upper, found, found.T)  # the same figure whichever side is asked for
            np.fill_diagonal(found, np.nan)
            return _best(names[0], names[0], days, found, k)
        return pd.concat([_best(names[0], names[1], days, found, k), _best(names[1], names[0], days.T, found.T, k)])

    ship_package(returns.sparkSession)
    candidates = dealt.groupBy("first", "second").applyInPandas(
        compared, "symbol string, other string, correlation double, days bigint")
    best = Window.partitionBy("symbol").orderBy(F.desc(F.round("correlation", TIE_DECIMALS)), "other")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return write_table(ranked.select("symbol", "rank", "other", "correlation", "days"), f"{work}/most_alike")
