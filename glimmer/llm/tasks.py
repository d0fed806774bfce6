"""Running NumPy work inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.workspace import fresh_folder, local_path, ship_package, write_table


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps restart from files."""
    return write_table(df, fresh_folder(df.sparkSession, f"llm/{name}"))


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def portions(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes in a text or binary column each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``times``, at most ``limit``; equally frequent ones are all in or all out."""
    step = F.floor(F.log2("times") * 16)
    total, least = 0, None
    for row in table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["step"]
    return table.where(F.lit(False) if least is None else step >= least)


def vectors(column: pa.Array) -> np.ndarray:
    """An array column of equally long vectors as a float64 matrix."""
    if not len(column):
        return np.empty((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Runs of equal ``key`` in sorted batches, each as (key, its slices), read as they come.

    Every run's slices must be used up before the next run is asked for.
    """
    pending: list[pa.RecordBatch] = []

    def following() -> pa.RecordBatch | None:
        while not pending:
            batch = next(batches, None)
            if batch is None:
                return None
            if batch.num_rows:
                pending.append(batch)
        return pending.pop()

    def run(value: object) -> Iterator[pa.RecordBatch]:
        while (batch := following()) is not None:
            keys = batch.column(key)
            same = batch.num_rows
            if keys[same - 1].as_py() != value:
                same = int(np.argmin(np.array([k == value for k in keys.to_pylist()])))
            if same < batch.num_rows:
                pending.append(batch.slice(same))
            if same:
                yield batch.slice(0, same)
            if same < batch.num_rows:
                return

    while (first := following()) is not None:
        pending.append(first)
        value = first.column(key)[0].as_py()
        yield value, run(value)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one made from it that ``df`` has no column of."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def spread(*columns: Column | str) -> Column:
    """A non-negative hash of the columns, for dealing rows out evenly."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(2**62 - 1))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    local = local_path(path)
    return (fs.LocalFileSystem(), local) if local is not None else fs.FileSystem.from_uri(path)


def open_output(path: str) -> pa.NativeFile:
    """A new file in the shared folder."""
    system, target = _opened(path)
    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(target, compression=None)


def open_input(path: str) -> pa.NativeFile:
    system, source = _opened(path)
    return system.open_input_stream(source, compression=None)


def write_file(path: str, content: bytes) -> None:
    """Writes a whole file in the shared folder; readers never see part of it, and a repeat replaces it."""
    system, target = _opened(path)
    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    draft = f"{target}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(content)
    system.move(draft, target)


def read_file(path: str) -> bytes | None:
    """A file's content, or None if there is no such file."""
    system, source = _opened(path)
    if system.get_file_info(source).type == fs.FileType.NotFound:
        return None
    with system.open_input_stream(source) as file:
        return file.read()
