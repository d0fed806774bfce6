"""Per-batch snapshots for ``foreachBatch`` sinks, and stream sources over tables.

A sink writes batch ``n``'s result to ``<root>/batch=<n>`` with mode
``overwrite`` and marks it with ``_SUCCESS`` (Spark's committer does), so a
retried batch replaces exactly its own output. The state a batch builds on is
the newest committed snapshot of an earlier batch; the streaming checkpoint
guarantees that batch has finished before ``n`` starts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> Iterator[int]:
    """Batch ids under ``root`` (below ``before`` when given) whose snapshot was committed, newest first."""
    fs, jpath = _filesystem(spark, root)
    if not fs.exists(jpath):
        return
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    ids = [int(name.split("=", 1)[1]) for name in names if name.startswith("batch=")]
    for batch_id in sorted((b for b in ids if before is None or b < before), reverse=True):
        if fs.exists(_filesystem(spark, f"{snapshot_path(root, batch_id)}/_SUCCESS")[1]):
            yield batch_id


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None,
                    schema: StructType | str | None = None) -> DataFrame | None:
    """The newest committed snapshot (below ``before`` when given), or None."""
    newest = next(committed_batches(spark, root, before), None)
    if newest is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(root, newest))


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on retry) batch ``batch_id``'s snapshot."""
    df.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


def batch_outputs(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame | None:
    """Union of the committed per-batch outputs."""
    ids = list(committed_batches(spark, root))
    if not ids:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[snapshot_path(root, b) for b in ids])


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables as a file stream.

    All files that wait make one batch. A sink that merges batches into a stored table then
    goes over that table once for a backlog, not once for each of its files.

    A table stored as a folder is streamed file by file; a table stored as one
    file is picked out of the folder by name.
    """
    path = f"{tables}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    fs, jpath = _filesystem(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop."""
    query = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
