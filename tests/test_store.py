"""Feature store folding, quarantine, cell upserts and lookups."""

from pyspark.sql import functions as F

from glimmer.operators import store

PROFILE = "[" + ", ".join(str(100 + i) for i in range(30)) + "]"
OTHER = "[" + ", ".join(str(50 + i) for i in range(30)) + "]"
SCHEMA = "put_id bigint, row_key string, column_name string, value string, version bigint"


def puts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_last_write_wins_and_invalid_is_kept(spark):
    log = puts(spark, [
        (1, "a", "data:feature", PROFILE, 10),
        (2, "a", "data:feature", OTHER, 5),          # a late write of an older version
        (3, "b", "data:feature", PROFILE, 7),
        (4, "b", "data:feature", "Error", 9),        # the current value is invalid
        (5, "c", "data:feature", OTHER, 3),
        (6, "c", "data:feature", PROFILE, 3),        # same version: greater put id wins
        (6, "c", "data:feature", PROFILE, 3),        # an exact repeat
        (7, "d", "feature:", PROFILE, 99),           # another column does not count
        (8, "IMG", "data:feature", PROFILE, 1),
        (9, "img", "data:feature", OTHER, 2),        # stems are case-sensitive
    ])
    got = {r.row_key: r for r in store.compact_features(log).collect()}
    assert set(got) == {"a", "b", "c", "IMG", "img"}
    assert got["a"].feature[0] == 100 and got["a"].version == 10 and got["a"].put_id == 1
    assert got["b"].valid is False and got["b"].feature is None and got["b"].put_id == 4
    assert got["c"].put_id == 6 and got["c"].valid
    assert got["img"].feature[0] == 50


def test_quarantine_reasons(spark):
    log = puts(spark, [
        (1, "a", "data:feature", None, 1),
        (2, "a", "data:feature", "[1, 2]", 2),
        (3, "a", "data:feature", "[" + ", ".join(["300"] * 30) + "]", 3),
        (4, "a", "data:feature", "Error", 4),
        (5, "a", "data:feature", PROFILE, 5),
        (5, "a", "data:feature", PROFILE, 5),
        (6, "a", "other:feature", "Error", 6),
    ])
    got = {r.put_id: r.reason for r in store.invalid_feature_puts(log).collect()}
    assert got == {1: "null", 2: "length", 3: "range", 4: "malformed"}


def test_upsert_cells(spark):
    log = puts(spark, [
        (1, "a", "data:feature", "x", 1),
        (2, "a", "data:feature", "y", 2),
        (3, "a", "feature:", None, 1),
        (4, "a", "meta:size", "9", 1),               # undeclared family
        (5, "a", "data:jpg:raw", "z", 1),            # split at the first colon
    ])
    cells, rejected = store.upsert_cells(log)
    got = {(r.family, r.qualifier): (r.value, r.version) for r in cells.collect()}
    assert got == {("data", "feature"): ("y", 2), ("feature", ""): (None, 1),
                   ("data", "jpg:raw"): ("z", 1)}
    assert [r.put_id for r in rejected.collect()] == [4]
    again, _ = store.upsert_cells(log.unionByName(log))
    assert sorted(again.collect()) == sorted(cells.collect())


def test_lookups_report_misses(spark):
    current = spark.createDataFrame(
        [("a", [1] * 30, True), ("b", None, False)], "row_key string, feature array<int>, valid boolean")
    names = spark.createDataFrame([("a.jpg",), ("b.jpg",), ("c.jpg",), ("A.jpg",), ("a-1.jpg",)],
                                  "name string")
    got = {r.name: (r.found, r.feature) for r in store.lookup_features(names, current).collect()}
    assert got == {"a.jpg": (True, [1] * 30), "b.jpg": (True, None), "c.jpg": (False, None),
                   "A.jpg": (False, None)}
    blobs = spark.createDataFrame([("a", "jpg", b""), ("c", "jpg", b"xy")],
                                  "row_key string, ext string, content binary")
    stems = spark.createDataFrame([("a",), ("b",), ("a",)], "row_key string")
    got = {r.row_key: (r.found, r.content) for r in store.lookup_images(stems, blobs).collect()}
    assert got == {"a": (True, bytearray(b"")), "b": (False, None)}
