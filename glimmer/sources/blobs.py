"""Binary files: walk a folder tree, read its files, and write rows of bytes out as files.

Files are written from the executors that hold the rows, through Arrow's file
system layer, so the same code writes to a local disk, HDFS or an object store.
Names are a pure function of the row, so a retried task rewrites the same files
and never adds others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.workspace import qualified, ship_package, write_table

#: Bytes of files that a reading task takes on average, and files that it takes at most.
READ_BYTES, READ_FILES = 64 << 20, 10_000
#: Bytes that a file's own name may have on common file systems.
NAME_BYTES = 255
#: Rows of images or files that a task takes in hand at once.
PORTION = 128


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in short batches, one of them at least.

    What a task makes of images may be many times their size, so a whole batch of results
    would not fit its memory.
    """
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), PORTION):
            yield batch.slice(start, PORTION)


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark hands images and files to Python workers in short batches too.

    Steps that follow each other in a task have a worker each, and each holds a batch or two.
    The session's own setting holds again afterwards.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, PORTION)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _open_filesystem(uri: str):
    from pyarrow import fs

    from glimmer.workspace import local_path

    local = local_path(uri)
    if local is not None:
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(uri)


def walk_files(spark: SparkSession, root: str, work: str, pattern: str = "") -> DataFrame:
    """``path`` (below ``root``) and ``size`` of every file at any depth whose name matches ``pattern``.

    Each level of folders is listed by Spark tasks, with names that Spark's own file
    listing would skip (those starting with ``_`` or ``.``). Listings go to ``work``.
    """
    root = qualified(spark, root)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = _open_filesystem(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([f"{folder}/{i.base_name}".lstrip("/") for i in found], pa.string()),
                    "is_folder": pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_()),
                    "size": pa.array([i.size for i in found], pa.int64())})

    ship_package(spark)
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        listed = folders.mapInArrow(entries, "path string, is_folder boolean, size long")
        levels.append(write_table(listed, f"{work}/listings/{len(levels)}"))
        folders = levels[-1].where("is_folder").select("path").repartition("path")
    files = reduce(DataFrame.union, levels).where("not is_folder").select("path", "size")
    return files.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(pattern))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``(path, content)``: the bytes of each of ``files(path, size)`` below ``root``.

    Files are dealt to so many tasks that each has a bounded share of the bytes, and at
    least to one for each core; a large file holds up only its own task.
    """
    root = qualified(files.sparkSession, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_filesystem(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():  # one file at a time in memory
                with filesystem.open_input_stream(f"{base}/{path}") as stream:
                    yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.string()),
                                                      "content": pa.array([stream.read()], pa.binary())})
    ship_package(files.sparkSession)
    count, size = files.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    # an explicit number, since adaptive execution would merge rows as short as paths into one task
    tasks = max(min(count, cores), size // READ_BYTES, count // READ_FILES, 1)
    return files.select("path").repartition(tasks, "path").mapInArrow(run, "path string, content binary")


def stored_name(name: str) -> str:
    """The name below the folder under which a file called ``name`` is written.

    It is ``name`` itself unless its last part is too long for a file system. Then that part is
    cut, and a tilde and its SHA-256 digest keep it apart from others; the extension stays.
    """
    parent, slash, own = name.rpartition("/")
    if len(own.encode()) <= NAME_BYTES:
        return name
    ending = own[own.rfind("."):] if "." in own[-16:] else ""
    start = own.encode()[:100].decode(errors="ignore")
    return f"{parent}{slash}{start}~{hashlib.sha256(own.encode()).hexdigest()}{ending}"


def write_files(df: DataFrame, folder: str, name_col: str, content_col: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Write each row's bytes to ``folder/<name>``; returns the manifest
    ``(file_name, length)`` and the columns in ``keep`` lazily. Run an action on it
    to write. A name may hold a subfolder. A file whose name is too long for a file
    system is written as :func:`stored_name` says and keeps its full name in the manifest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_filesystem(folder)
        made = set()
        for batch in portions(batches):
            names = batch.column(name_col).to_pylist()
            contents = batch.column(content_col).to_pylist()
            lengths = []
            for name, content in zip(names, contents):
                data = content or b""
                target = f"{base}/{stored_name(str(name))}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                lengths.append(len(data))
            yield pa.RecordBatch.from_pydict({
                "file_name": pa.array(names, pa.string()),
                "length": pa.array(lengths, pa.int64()),
                **{c: batch.column(c) for c in keep},
            })
    ship_package(df.sparkSession)
    kept = "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    return df.select(name_col, content_col, *keep) \
        .mapInArrow(run, "file_name string, length bigint" + kept)


def export_files(df: DataFrame, folder: str, name_col: str, content_col: str,
                 manifest_path: str) -> DataFrame:
    """Write the files and a Parquet manifest of them; return the manifest."""
    written = write_files(df, folder, name_col, content_col)
    with short_batches(df.sparkSession):
        written.write.mode("errorifexists").parquet(manifest_path)
    return df.sparkSession.read.parquet(manifest_path)
