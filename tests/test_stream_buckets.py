"""A keyed table kept by a stream rewrites only what a batch touches."""

from glimmer.streaming.buckets import replace_rows, stored_rows
from glimmer.streaming.snapshots import latest_snapshot

SCHEMA = "name string, value int"


def test_a_batch_rewrites_its_own_buckets(spark, work):
    def put(rows, batch_id):
        replace_rows(spark.createDataFrame(rows, SCHEMA), "name", work, batch_id, SCHEMA)

    def read(before=None):
        return sorted(map(tuple, stored_rows(spark, work, SCHEMA, before).collect()))

    assert read() == []
    first = [(f"k{i}", i) for i in range(300)]
    put(first, 0)
    assert read() == sorted(first)
    for _ in range(2):  # a retried batch changes nothing
        put([("k7", 70), ("k7", 71)], 1)
        assert read() == sorted([r for r in first if r[0] != "k7"] + [("k7", 70), ("k7", 71)])
    places = latest_snapshot(spark, f"{work}/places").groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in places} == {0: 63, 1: 1}
    before = read()
    put([], 2)
    assert read() == before and read(before=1) == sorted(first)
