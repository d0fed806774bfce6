"""Screening steps on literal series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from glimmer.operators import stocks

BAR = "symbol string, date date, open double, high double, low double, close double, adj_close double"


def days(n, start=dt.date(2018, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def series(spark, closes, symbol="A"):
    rows = [(symbol, d, c, c, c, c, c) for d, c in zip(days(len(closes)), closes)]
    return spark.createDataFrame(rows, BAR)


def test_adjust_ohlc(spark):
    df = spark.createDataFrame([("A", dt.date(2018, 1, 1), 10.0, 12.0, 8.0, 10.0, 5.0),
                                ("A", dt.date(2018, 1, 2), 10.0, 12.0, 8.0, 0.0, 5.0)], BAR)
    rows = stocks.adjust_ohlc(df).orderBy("date").collect()
    assert (rows[0].open, rows[0].high, rows[0].low, rows[0].close) == (5.0, 6.0, 4.0, 5.0)
    assert rows[1].open is None and rows[1].close == 5.0


def test_moving_averages_and_signal(spark):
    df = stocks.adjust_ohlc(series(spark, [float(i) for i in range(1, 61)]))
    out = stocks.crossover_signal(stocks.moving_averages(df)).orderBy("date").collect()
    assert out[18].ma20 is None and out[19].ma20 == 10.5
    assert out[48].ma50 is None and out[49].ma50 == 25.5
    assert sum(r.signal for r in out) == 11
    assert out[0].signal == 0.0


def test_null_inside_window_blanks_the_average(spark):
    closes = [10.0] * 25
    closes[22] = None
    df = stocks.adjust_ohlc(series(spark, closes))
    out = stocks.moving_averages(df).orderBy("date").collect()
    assert out[21].ma20 == 10.0 and out[22].ma20 is None and out[24].ma20 is None


def test_half_even_rounding_of_the_mean(spark):
    # Means 10.125 and 10.135 round to 10.12 and 10.14 (half to even).
    a = [10.0] * 19 + [12.5]
    b = [10.0] * 19 + [12.7]
    out = [stocks.moving_averages(stocks.adjust_ohlc(series(spark, c))).orderBy("date").collect()[-1]
           for c in (a, b)]
    assert out[0].ma20 == 10.12 and out[1].ma20 == 10.14


def test_volatility(spark):
    df = series(spark, [100.0, 110.0, 99.0]).withColumn("signal", F.lit(0.0))
    stats = stocks.symbol_statistics(df, spark.createDataFrame([("A",)], "symbol string")).first()
    assert stats.volatility == pytest.approx(2.252523, abs=1e-6)


def test_log_returns_edges(spark):
    out = stocks.log_returns(stocks.adjust_ohlc(series(spark, [10.0, 0.0, 5.0, None, 5.0]))) \
        .orderBy("date").collect()
    assert [r.log_return for r in out] == [None, None, None, None, None]
    out = stocks.log_returns(stocks.adjust_ohlc(series(spark, [1.0, math.e]))).orderBy("date").collect()
    assert out[1].log_return == pytest.approx(1.0)


def test_failed_symbol_rescales_scores(spark):
    stats = spark.createDataFrame([("A", 10, 0.4, False), ("B", 6, 0.2, False)],
                                  "symbol string, bullish_days bigint, volatility double, failed boolean")
    got = {r.symbol: r.score for r in stocks.scores(stats).collect()}
    assert got["A"] == pytest.approx(0.5) and got["B"] == pytest.approx(0.55)
    failed = stats.unionByName(spark.createDataFrame(
        [("C", 0, 1.0, True)], "symbol string, bullish_days bigint, volatility double, failed boolean"))
    got = {r.symbol: r.score for r in stocks.scores(failed).collect()}
    assert got["A"] == pytest.approx(0.8) and got["B"] == pytest.approx(0.7)


def test_statistics_defaults(spark):
    enriched = series(spark, [5.0, 5.0]).withColumn("signal", F.lit(1.0))
    universe = spark.createDataFrame([("A",), ("Z",)], "symbol string")
    got = {r.symbol: r for r in stocks.symbol_statistics(enriched, universe).collect()}
    assert got["A"].bullish_days == 2 and got["A"].volatility == 1.0 and not got["A"].failed
    assert got["Z"].bullish_days == 0 and got["Z"].volatility == 1.0 and got["Z"].failed


def test_recommend_ties_and_short_lists(spark):
    scored = spark.createDataFrame([("B", 0.5), ("A", 0.5), ("C", 0.9)], "symbol string, score double")
    rows = stocks.recommend(scored, 5).collect()
    assert [(r.rank, r.symbol) for r in rows] == [(1, "C"), (2, "A"), (3, "B")]


def test_universe_and_bars(spark):
    watch = spark.createDataFrame([(" abc\t",), ("ABC",), ("xyz",)], "symbol string")
    assert sorted(r.symbol for r in stocks.universe(watch).collect()) == ["ABC", "XYZ"]
    bars = spark.createDataFrame([
        ("ABC", dt.date(2016, 12, 30), dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("ABC", dt.date(2017, 1, 3), dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("ABC", dt.date(2017, 1, 3), dt.datetime(2020, 2, 1), 2.0, 2.0, 2.0, float("nan"), 2.0),
        ("ABC", dt.date(2017, 1, 3), dt.datetime(2020, 2, 1), 2.0, 2.0, 2.0, float("nan"), 2.0),
        ("QQQ", dt.date(2017, 1, 3), dt.datetime(2020, 2, 1), 2.0, 2.0, 2.0, 2.0, 2.0),
    ], "symbol string, date date, fetched_at timestamp, open double, high double, low double, "
       "close double, adj_close double")
    rows = stocks.latest_bars(bars, stocks.universe(watch)).collect()
    assert len(rows) == 1 and rows[0].open == 2.0 and rows[0].close is None


def test_description_slice(spark):
    page = "<html>Description<" + "x" * 57 + "Makes widgets.</p> tail</p>"
    pages = spark.createDataFrame([
        (1, "ABC", stocks.PROFILE_URL.format(symbol="ABC"), dt.datetime(2020, 1, 1), 200, page),
        (2, "ABC", stocks.PROFILE_URL.format(symbol="ABC"), dt.datetime(2019, 1, 1), 200, "old"),
        (3, "DEF", stocks.PROFILE_URL.format(symbol="DEF"), dt.datetime(2020, 1, 1), 200,
         "Description<" + "é" * 57 + "Grüße</p>"),
        (4, "GHI", stocks.PROFILE_URL.format(symbol="GHI"), dt.datetime(2020, 1, 1), 200, "no marker"),
        (5, "JKL", stocks.PROFILE_URL.format(symbol="JKL"), dt.datetime(2020, 1, 1), 200,
         "Description<" + "y" * 80),
        (6, "MNO", stocks.PROFILE_URL.format(symbol="MNO"), dt.datetime(2021, 1, 1), 404, "gone"),
    ], "fetch_id bigint, symbol string, url string, fetched_at timestamp, status int, html string")
    symbols = spark.createDataFrame([(s,) for s in ["ABC", "DEF", "GHI", "JKL", "MNO"]], "symbol string")
    got = {r.symbol: r.description for r in stocks.company_descriptions(symbols, pages).collect()}
    assert got == {"ABC": "Makes widgets.", "DEF": "Grüße", "GHI": None, "JKL": None}


def test_trades_run_from_signal_to_its_end(spark):
    # 0 1 1 0 1: one trade ends at the next bar without the signal, the last at its own begin
    rows = [("A", d, p, s) for d, p, s in zip(days(5), [1.0, 2.0, 4.0, 3.0, 5.0], [0.0, 1.0, 1.0, 0.0, 1.0])]
    trades = stocks.crossover_trades(spark.createDataFrame(rows, "symbol string, date date, price double, signal double"))
    found = [(r.begins, r.ends, r.gain) for r in trades.orderBy("begins").collect()]
    assert found == [(days(5)[1], days(5)[3], 0.5), (days(5)[4], days(5)[4], 0.0)]
