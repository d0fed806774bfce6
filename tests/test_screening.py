"""Screening by year and month against single screenings of the same bars."""

import os

import pytest
from pyspark.sql import functions as F

from glimmer.operators import stocks
from glimmer.plans import screening


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    read = [spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("watchlist", "daily_bars")]
    return read


def screened(watchlist, bars):
    """``(symbol, score)`` of the five best symbols over exactly these bars."""
    series = stocks.crossover_signal(stocks.moving_averages(screening.kept_bars(watchlist, bars)))
    stats = stocks.symbol_statistics(series, stocks.universe(watchlist))
    return [(r.symbol, pytest.approx(r.score)) for r in stocks.recommend(stocks.scores(stats)).orderBy("rank").collect()]


def by_period(rows, period):
    out = {}
    for r in sorted(rows, key=lambda r: (r[period], r["rank"])):
        out.setdefault(r[period], []).append((r.symbol, r.score))
    return out


def test_each_year_is_screened_on_its_own(spark, work, inputs):
    watchlist, bars = inputs
    bars.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .csv(f"{work}/prices")
    found = by_period(screening.screen_price_files(f"{work}/prices", watchlist, "2017-01-01", "9999-12-31", work)
                      .collect(), "year")
    years = {r[0] for r in screening.kept_bars(watchlist, bars).select(F.year("date")).distinct().collect()}
    assert set(found) == years
    for year in sorted(years)[-2:]:
        assert found[year] == screened(watchlist, bars.where(F.year("date") == year))


def test_backtest_replays_each_month(spark, work, inputs):
    watchlist, bars = inputs
    rows = screening.backtest(watchlist, bars, work).collect()
    found, gains = by_period(rows, "month"), {(r.month, r.symbol): r.gain for r in rows}
    closes = {}
    for r in screening.kept_bars(watchlist, bars).where("close is not null").orderBy("date").collect():
        closes.setdefault(r.symbol, {})[r.date.replace(day=1)] = r.close  # the month's last close stays
    months = sorted(found)
    for month in (months[0], months[len(months) // 2], months[-1]):
        assert found[month] == screened(watchlist, bars.where(F.col("date") <= F.last_day(F.lit(month))))
    for (month, symbol), gain in gains.items():
        own = closes.get(symbol, {})
        before = [own[m] for m in sorted(own) if m <= month]
        after = own.get(month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1))
        want = after / before[-1] - 1 if before and after is not None and before[-1] > 0 else None
        assert gain == (None if want is None else pytest.approx(want))
