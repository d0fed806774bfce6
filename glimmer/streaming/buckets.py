"""A keyed table kept by a stream: rows lie in buckets, and a batch rewrites only those it touches.

Batch ``n`` writes the buckets it changed to ``<root>/rows/batch=<n>/bucket=<b>``, then a small
table ``<root>/places`` that says which batch wrote each bucket last. A batch builds on the places
of the batches before it, so a retried one replaces exactly its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.streaming.snapshots import latest_snapshot, write_snapshot

#: Buckets of a new table. A table keeps its number, since its rows are found by it.
BUCKETS = 64
PLACES = "bucket int, batch bigint"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def has_rows_table(spark: SparkSession, root: str) -> bool:
    """Whether a batch has finished writing a keyed table at ``root``."""
    return latest_snapshot(spark, f"{root}/places") is not None


def buckets_of(rows: DataFrame, key: str) -> set[int]:
    """The buckets in which the keys of ``rows`` lie, at most ``BUCKETS``."""
    return {r.bucket for r in rows.select(_bucket(key).alias("bucket")).distinct().collect()}


def stored_rows(spark: SparkSession, root: str, schema: str, before: int | None = None,
                buckets: Collection[int] | None = None) -> DataFrame:
    """The table's rows as its last batch left them, or the last one below ``before``.

    With ``buckets`` only these are read. A table that doesn't exist yet has no rows.
    """
    places = latest_snapshot(spark, f"{root}/places", before, PLACES)
    paths = [f"{root}/rows/batch={place.batch}/bucket={place.bucket}" for place in (places.collect() if places else [])
             if buckets is None or place.bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_rows(rows: DataFrame, key: str, root: str, batch_id: int, schema: str) -> None:
    """Puts ``rows`` in the place of all stored rows that have one of their keys.

    ``rows`` are read several times, so they should come from a written table.
    """
    _rewrite(rows, key, root, batch_id, schema,
             lambda others: rows.unionByName(others.join(rows.select(key), key, "left_anti")))


def merge_rows(rows: DataFrame, key: str, root: str, batch_id: int, schema: str,
               fold: Callable[[DataFrame], DataFrame]) -> None:
    """Adds ``rows`` to the stored ones; ``fold`` makes of all rows of a key those that stay.

    ``rows`` are read several times, so they should come from a written table.
    """
    _rewrite(rows, key, root, batch_id, schema, lambda others: fold(rows.unionByName(others)))


def _rewrite(rows: DataFrame, key: str, root: str, batch_id: int, schema: str,
             merged: Callable[[DataFrame], DataFrame]) -> None:
    """Writes the buckets of ``rows`` anew, as ``merged`` makes them of the stored rows."""
    spark = rows.sparkSession
    touched = buckets_of(rows, key)
    earlier = latest_snapshot(spark, f"{root}/places", batch_id, PLACES)
    places = {place.bucket: place.batch for place in (earlier.collect() if earlier else [])}
    if touched:
        # a batch that meets no stored rows has nothing to be merged with
        new = merged(stored_rows(spark, root, schema, batch_id, touched)) if touched & places.keys() else rows
        # balanced files: a large bucket is shared by several tasks
        new.withColumn("bucket", _bucket(key)).hint("rebalance", "bucket").write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{root}/rows/batch={batch_id}")
    places |= dict.fromkeys(touched, batch_id)
    write_snapshot(spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1), f"{root}/places", batch_id)
