"""Where jobs keep what they write.

Every job writes into the shared folder named by ``spark.checkpoint.dir`` (the
folder all executors can reach), below a fresh per-run subfolder, so a job never
overwrites data that another job, or its own input, is still reading.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return qualified(spark, root.rstrip("/"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system spelled out.

    A path without a scheme lies on the cluster's default file system. Spark knows
    that, but file writers in tasks would take it for a local path.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/glimmer/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written.

    Reading the written files back cuts the lineage: later steps restart from
    the table, not from the whole plan, when an executor is lost.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """As :func:`write_table`, in sorted buckets of ``key``, so that a join on ``key`` leaves the rows where they are.

    Spark knows the buckets of catalog tables only. The files are therefore a table while they
    are written and opened; dropping it leaves them in place.
    """
    spark = df.sparkSession
    name, buckets = f"bucketed_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.format("parquet").mode("errorifexists").option("path", path) \
        .bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    opened = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return opened


def table_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The finished table at ``path``, else what ``build`` writes there: a restarted job prepares it once."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    file_system = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if file_system.exists(marker) else build()


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or a plain path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" not in uri:
        return uri
    return None


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The package is zipped once per application into the shared work folder and
    added with ``addPyFile``, so executors that did not start from this
    checkout can still run the Arrow stages.
    """
    import io
    import os
    import zipfile

    from pyarrow import fs

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_root(spark)}/glimmer/packages/{app}/glimmer.zip"
    local = local_path(target)
    if local is not None:
        filesystem, path = fs.LocalFileSystem(), local
    else:
        filesystem, path = fs.FileSystem.from_uri(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
