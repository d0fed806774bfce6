"""Correlated series against plain correlations. All series are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from glimmer.operators import comovement


def series(seed=3):
    """Returns with gaps: a scaled copy, an opposite, constant, late and short ones, and noise."""
    random = np.random.default_rng(seed)
    base = random.normal(0, 0.01, 120)
    named = {"base": base, "copy": base.copy(), "double": base * 2, "against": -base, "flat": np.full(120, 0.001),
             "none": np.zeros(120), "short": np.where(np.arange(120) < 49, base, np.nan),
             "shock": np.where(np.arange(120) == 5, 30.0, base)}
    named |= {f"n{i}": np.where(random.random(120) < 0.2, np.nan, base * i / 9 + random.normal(0, 0.01, 120))
              for i in range(9)}
    # moves only while all others rest
    named["apart"] = np.where(np.arange(120) < 60, 0.002, random.normal(0, 0.01, 120))
    named["early"] = np.where(np.arange(120) < 60, base, np.nan)
    return named


def plain(named, k):
    found = {}
    for a, x in named.items():
        others = []
        for b, y in named.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if a != b and both.sum() >= 50 and np.ptp(x[both]) > 0 and np.ptp(y[both]) > 0:
                others.append((-round(np.corrcoef(x[both], y[both])[0, 1], 9), b, int(both.sum())))
        for rank, (negative, b, days) in enumerate(sorted(others)[:k], 1):
            found[a, rank] = (b, -negative, days)
    return found


@pytest.mark.parametrize("block_symbols", [3, 256])
def test_most_alike_equals_plain_correlations(spark, work, block_symbols):
    named = series()
    rows = [(name, dt.date(2020, 1, 1) + dt.timedelta(days=i), None if np.isnan(v) else float(v))
            for name, values in named.items() for i, v in enumerate(values)]
    returns = spark.createDataFrame(rows, "symbol string, date date, log_return double")
    got = {(r.symbol, r["rank"]): (r.other, round(r.correlation, 9), r.days)
           for r in comovement.most_alike(returns, work, block_symbols=block_symbols).collect()}
    assert got == plain(named, 5)


def test_no_returns_give_no_rows(spark, work):
    empty = spark.createDataFrame([("a", dt.date(2020, 1, 1), None)], "symbol string, date date, log_return double")
    assert comovement.most_alike(empty, work).count() == 0
