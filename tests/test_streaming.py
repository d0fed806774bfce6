"""Streams end with the same rows as the batch jobs, also across a restart."""

import datetime as dt
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glimmer.operators import pixels, store, stocks
from glimmer.plans import gallery, jobs, screening
from glimmer.streaming import jobs as streams

PROFILE_A = "[" + ", ".join(str(100 + i) for i in range(30)) + "]"
PROFILE_B = "[" + ", ".join(str(40 + 2 * i) for i in range(30)) + "]"


def drop_file(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def puts_table(rows):
    cols = list(zip(*rows))
    return pa.table({"put_id": pa.array(cols[0], pa.int64()), "row_key": pa.array(cols[1]),
                     "column_name": pa.array(cols[2]), "value": pa.array(cols[3]),
                     "version": pa.array(cols[4], pa.int64())})


def test_feature_store_stream_equals_batch_after_restart(spark, work):
    inbox = local(f"{work}/inbox")
    batches = [
        [(1, "a", "data:feature", PROFILE_A, 5), (2, "b", "data:feature", "Error", 3)],
        [(3, "a", "data:feature", PROFILE_B, 4),            # older version arrives late
         (4, "b", "data:feature", PROFILE_B, 9), (4, "b", "data:feature", PROFILE_B, 9)],
        [(5, "c", "data:feature", PROFILE_A, 1), (6, "a", "feature:", PROFILE_B, 99)],
    ]
    schema = "put_id bigint, row_key string, column_name string, value string, version bigint"
    drop_file(inbox, "part-0.parquet", puts_table(batches[0]))
    drop_file(inbox, "part-1.parquet", puts_table(batches[1]))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    streams.maintain_feature_store(source, f"{work}/store", f"{work}/ck")
    drop_file(inbox, "part-2.parquet", puts_table(batches[2]))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    got = streams.maintain_feature_store(source, f"{work}/store", f"{work}/ck")
    want = store.compact_features(spark.createDataFrame([r for b in batches for r in b], schema))
    assert sorted(got.collect()) == sorted(want.collect())


def _upload_rows(ids, images):
    return pa.table({"upload_id": pa.array(ids, pa.int64()),
                     "content": pa.array([images[i] for i in ids], pa.binary())})


def test_upload_stream_matches_once(spark, work):
    rng = np.random.default_rng(3)
    images = {i: pixels.encode_png(rng.integers(0, 256, (40 + i, 50, 3), dtype=np.uint8))
              for i in range(6)}
    images[5] = b"corrupt bytes made up for the test"
    gallery_rows = [(f"g{i}", [int(x) for x in rng.integers(0, 256, 30)], True) for i in range(40)]
    current = spark.createDataFrame(gallery_rows, "row_key string, feature array<int>, valid boolean")
    inbox = local(f"{work}/inbox")
    drop_file(inbox, "a.parquet", _upload_rows([0, 1, 2], images))
    drop_file(inbox, "b.parquet", _upload_rows([2, 3, 5], images))     # 2 is redelivered
    drop_file(inbox, "c.parquet", _upload_rows([4, 0], images))        # 0 again
    source = spark.readStream.schema("upload_id bigint, content binary") \
        .option("maxFilesPerTrigger", 1).parquet(inbox)
    got = streams.match_upload_stream(source, current, f"{work}/out", f"{work}/ck", work)
    uploads = spark.createDataFrame([(i, images[i]) for i in [0, 1, 2, 2, 3, 5, 4, 0]],
                                    "upload_id bigint, content binary")
    probes = gallery.probe_profiles(uploads, f"{work}/batch")
    want = gallery.match_probes(probes, current, f"{work}/batch") \
        .selectExpr("upload_id", "row_key", "metric AS distance")
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 5


def test_stock_stream_equals_batch(spark, work):
    rng = np.random.default_rng(11)
    rows = []
    start = dt.date(2016, 12, 20)
    for sym in ["AAA", "BBB"]:
        price = 50.0
        for i in range(90):
            price = max(1.0, price + float(rng.normal(0, 1)))
            d = start + dt.timedelta(days=i)
            fetched = dt.datetime(2021, 1, 1)
            rows.append((sym, d, price, price + 1, price - 1, price, price * 0.9, fetched))
            if i % 17 == 0:   # a restatement fetched later
                rows.append((sym, d, price, price + 1, price - 1, price * 1.1, price, dt.datetime(2021, 2, 1)))
    rng.shuffle(rows)
    names = ["symbol", "date", "open", "high", "low", "close", "adj_close", "fetched_at"]
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "adj_close double, fetched_at timestamp")
    inbox = local(f"{work}/inbox")
    for part in range(3):
        chunk = rows[part::3]
        table = pa.table({n: [r[i] for r in chunk] for i, n in enumerate(names)})
        drop_file(inbox, f"part-{part}.parquet", table)
    watch = spark.createDataFrame([("aaa ",), ("BBB",), ("CCC",)], "symbol string")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    got = streams.maintain_stock_scores(source, watch, f"{work}/scores", f"{work}/ck")
    bars = spark.createDataFrame(rows, schema.replace("fetched_at timestamp", "fetched_at timestamp"))
    pages = spark.createDataFrame([], "fetch_id bigint, symbol string, url string, "
                                      "fetched_at timestamp, status int, html string")
    enriched = screening.enrich(watch, bars, pages, f"{work}/batch")
    want = screening.score_symbols(enriched, watch, f"{work}/batch")
    g = {r.symbol: r for r in got.collect()}
    w = {r.symbol: r for r in want.collect()}
    assert set(g) == set(w) == {"AAA", "BBB", "CCC"}
    for s in w:
        assert g[s].bullish_days == w[s].bullish_days and g[s].failed == w[s].failed
        assert g[s].score == pytest.approx(w[s].score, abs=1e-12)
    restarted = streams.maintain_stock_scores(source, watch, f"{work}/scores", f"{work}/ck")
    assert {r.symbol: r for r in restarted.collect()} == g


def test_gallery_index_stream_equals_batch(spark, work, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    files = spark.read.parquet(f"{tables}/photo_files.parquet")
    puts = spark.read.parquet(f"{tables}/feature_puts.parquet")
    inbox = f"{work}/inbox"
    # Files arrive in three batches in hash order, so equal names can arrive
    # with the smaller path last.
    files.repartition(3, "content").write.parquet(inbox)
    source = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    start = gallery.compact_store(puts, f"{work}/start")
    got = streams.maintain_gallery_index(source, start, f"{work}/index", f"{work}/ck", work)
    want = gallery.build_feature_index(files, puts, f"{work}/batch")
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_backlog_of_files_costs_the_feature_store_one_pass(spark, work):
    rows = [(i, f"k{i % 7}", "data:feature", PROFILE_A if i % 2 else PROFILE_B, i * 5 % 11) for i in range(60)]
    for part in range(6):
        drop_file(local(f"{work}/tables/feature_puts.parquet"), f"part-{part}.parquet", puts_table(rows[part::6]))
    got = jobs.stream_feature_store(spark, f"{work}/tables", f"{work}/run").collect()
    want = store.compact_features(spark.read.parquet(f"{work}/tables/feature_puts.parquet")).collect()
    assert sorted(got) == sorted(want)
    assert os.listdir(local(f"{work}/run/store/store/rows")) == ["batch=0"]


def test_a_backlog_of_files_costs_the_gallery_index_one_pass(spark, work):
    rng = np.random.default_rng(5)
    for part in range(3):
        names = [f"photo{part}.jpg", "same.jpg"]
        drop_file(local(f"{work}/tables/photo_files.parquet"), f"part-{part}.parquet", pa.table({
            "path": [f"file:/srv/gallery/{part}/{n}" for n in names], "name": names,
            "content": [pixels.encode_png(rng.integers(0, 256, (40, 50, 3), dtype=np.uint8)) for _ in names]}))
    drop_file(local(f"{work}/tables/feature_puts.parquet"), "part-0.parquet",
              puts_table([(1, "same", "data:feature", PROFILE_A, 5), (2, "other", "data:feature", PROFILE_B, 3)]))
    got = jobs.stream_gallery_index(spark, f"{work}/tables", f"{work}/run").collect()
    assert sorted(got) == sorted(jobs.build_feature_index(spark, f"{work}/tables").collect())
    assert sorted(os.listdir(local(f"{work}/run/index/state/rows"))) == ["batch=-1", "batch=0"]


def test_a_backlog_of_files_costs_the_scores_one_pass(spark, work):
    for part in range(3):
        days = [dt.date(2017, 1, 2) + dt.timedelta(days=i) for i in range(part, 90, 3)]
        prices = {c: [50.0 + d.day for d in days] for c in stocks.PRICE_COLUMNS}
        drop_file(local(f"{work}/tables/daily_bars.parquet"), f"part-{part}.parquet", pa.table({
            "symbol": ["AAA"] * len(days), "date": days, "fetched_at": [dt.datetime(2021, 1, 1)] * len(days), **prices}))
    drop_file(local(f"{work}/tables"), "watchlist.parquet", pa.table({"symbol": ["AAA", "BBB"]}))
    got = jobs.stream_stock_scores(spark, f"{work}/tables", f"{work}/run").collect()
    assert {r.symbol: r.failed for r in got} == {"AAA": False, "BBB": True}
    assert os.listdir(local(f"{work}/run/scores/bars/rows")) == ["batch=0"]


def test_a_gallery_batch_moves_contents_once(spark, work, monkeypatch, capsys):
    names = ["a.jpg", "b.jpg"]
    drop_file(local(f"{work}/inbox"), "part-0.parquet", pa.table({
        "path": [f"file:/srv/gallery/{n}" for n in names], "name": names,
        "content": [pixels.encode_png(np.zeros((40, 50, 3), np.uint8))] * 2}))
    plans, decode = [], gallery.decode_files

    def explained(files, *rest):
        capsys.readouterr()
        files.explain("formatted")
        plans.append(capsys.readouterr().out)
        return decode(files, *rest)

    monkeypatch.setattr(gallery, "decode_files", explained)
    start = spark.createDataFrame([("a", [1] * 30, True)], "row_key string, feature array<int>, valid boolean")
    source = spark.readStream.schema("path string, name string, content binary").parquet(f"{work}/inbox")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to be sent to every task
    try:
        got = streams.maintain_gallery_index(source, start, f"{work}/index", f"{work}/ck", work)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.row_key for r in got.collect()) == ["a", "b"]
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans[0])
    assert len([columns for columns in moved if "content#" in columns]) == 1
