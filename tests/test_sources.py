"""File sources and the wide-row layout."""

import datetime as dt
import os

from pyspark.sql import functions as F

from glimmer.operators.wide import pack_wide_rows
from glimmer.sources.blobs import export_files, read_files, stored_name, walk_files
from glimmer.sources.libsvm import read_libsvm
from glimmer.sources.prices import load_prices


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_wide_rows_packed_and_replicated(spark, work):
    profiles = spark.createDataFrame([(f"n{i}.jpg", [i] * 30) for i in range(5)],
                                     "name string, profile array<int>")
    packed = pack_wide_rows(profiles, f"{work}/a", slots=3).collect()
    assert len(packed) == 10 and {r.row_key for r in packed} == {"1", "2"}
    cell = {(r.row_key, r.family, r.qualifier): r.value for r in packed}
    assert cell[("2", "CF2", "Name2")] == "n4.jpg"
    assert cell[("1", "CF1", "Feature1")] == "[" + ", ".join(["0"] * 30) + "]"
    replicated = pack_wide_rows(profiles, f"{work}/b", slots=3, layout="replicated").collect()
    assert len(replicated) == 30 and len({r.row_key for r in replicated}) == 5


def test_walk_and_libsvm_files(spark, work):
    folder = local(f"{work}/files")
    os.makedirs(f"{folder}/nested", exist_ok=True)
    for name, data in [("a.jpg", b"abc"), ("nested/b.jpg", b"de"), ("_hidden.jpg", b"x"),
                       ("empty.jpg", b"")]:
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)
    photos = walk_files(spark, folder, work, r"\.jpg$")
    got = {r.path: bytes(r.content) for r in read_files(photos, folder).collect()}
    assert got == {"a.jpg": b"abc", "nested/b.jpg": b"de", "_hidden.jpg": b"x", "empty.jpg": b""}
    tasks = read_files(photos, folder).select(F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() > 1
    with open(f"{folder}/points.txt", "w") as f:
        f.write("1 1:0.5 3:2\n0 2:1\n")
    rows = read_libsvm(spark, f"{folder}/points.txt").collect()
    assert [r.features.toArray().tolist() for r in rows] == [[0.5, 0.0, 2.0, 0.0], [0.0, 1.0, 0.0, 0.0]]


def test_load_prices_range_and_symbols(spark, work):
    bars = spark.createDataFrame([
        ("A", dt.date(2016, 12, 30), 1.0), ("A", dt.date(2017, 1, 2), 1.0),
        ("B", dt.date(2017, 1, 2), 1.0), ("A", dt.date(2018, 1, 2), 1.0),
    ], "symbol string, date date, close double")
    path = f"{work}/bars"
    bars.write.parquet(path)
    symbols = spark.createDataFrame([("A",)], "symbol string")
    got = load_prices(spark, path, symbols, end="2017-12-31").collect()
    assert [(r.symbol, r.date) for r in got] == [("A", dt.date(2017, 1, 2))]


def test_labelled_lines_check_every_index_and_value(spark):
    from glimmer.sources.libsvm import parse_labelled
    lines = ["1 1:2 4:3", "1 1:2 5:3", "1 0:1", "2 12:5", "2 13:5", "0 1:1e999", "1 1:2\r"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    for features, good in ((4, {0, 6}), (12, {0, 1, 3, 6})):
        valid, invalid = parse_labelled(df, features)
        assert {r.line_id for r in valid.collect()} == good
        assert {r.line_id for r in invalid.collect()} == set(range(len(lines))) - good


def test_files_with_names_too_long_for_a_file_system_are_exported(spark, work):
    long = ["x" * 252 + ".jpg", "x" * 253 + ".jpg"]
    blobs = [(long[0], b"one"), (long[1], b"two"), ("a.jpg", b""), ("y" * 251 + ".jpg", b"three")]
    df = spark.createDataFrame(blobs, "name string, content binary")
    for run in ("first", "again"):  # a repeated export leaves the same files
        manifest = export_files(df, f"{work}/files", "name", "content", f"{work}/{run}")
        assert {(r.file_name, r.length) for r in manifest.collect()} == {(n, len(c)) for n, c in blobs}
    folder = local(f"{work}/files")
    assert set(os.listdir(folder)) == {stored_name(n) for n, _ in blobs} >= {"a.jpg", "y" * 251 + ".jpg"}
    for name, content in blobs:
        with open(f"{folder}/{stored_name(name)}", "rb") as file:
            assert file.read() == content
