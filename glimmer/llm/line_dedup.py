"""Removing lines that many documents share.

One pass hashes the lines and counts their documents. The hashes of lines found
often enough go, by shard, into minimal perfect hashes that index arrays of
fingerprints, document counts and last holders, one file for each shard in the
shared folder. A second pass looks each document's lines up in those arrays, so
lines are never joined, and a task holds a few shards at a time.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import grouped, map_batches, portions, read_file, utf8, write_file, written
from glimmer.llm.words import mixed
from glimmer.workspace import fresh_folder

SHARD_LINES = 1 << 20
#: Bytes of text whose lines are looked up together, each shard once.
LOOKED_UP = 1 << 24


class MinimalPerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, in about four bits a key.

    Each level is a bit field; a key that falls on a bit alone owns it, the others go
    on to the next level. A key's number is the rank of its bit. Foreign keys get
    some number or none, so users compare a fingerprint.
    """

    def __init__(self, fields: list[np.ndarray], sizes: np.ndarray):
        self.fields, self.sizes = fields, sizes
        counts = np.cumsum([0, *(int(np.bitwise_count(f).sum()) for f in fields)])
        self.ranks = [first + np.cumsum(np.bitwise_count(f), dtype=np.int64) - np.bitwise_count(f)
                      for f, first in zip(fields, counts)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mixed(keys + mixed(np.array([level + 1], np.uint64))) % np.uint64(size)

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalPerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("equal keys can't have numbers of their own")
        fields, sizes = [], []
        while len(keys):
            size = 2 * len(keys) + 64
            place = cls._place(keys, len(fields), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            fields.append(np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(fields, np.array(sizes, np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for keys that no level owns."""
        result, waiting = np.full(len(keys), -1), np.arange(len(keys))
        for level, (field, rank, size) in enumerate(zip(self.fields, self.ranks, self.sizes)):
            place = self._place(keys[waiting], level, size)
            word, bit = (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
            owned = (field[word] & bit) != 0
            result[waiting[owned]] = (rank[word] + np.bitwise_count(field[word] & (bit - np.uint64(1))))[owned]
            waiting = waiting[~owned]
        return result


def _line_hashes(text: bytes | None, least_length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's lines, the numbers of those with a long enough key, and their 128-bit hashes in two columns."""
    lines = (text or b"").split(b"\n")
    numbers, hashes = [], []
    for number, line in enumerate(lines):
        if len(line) >= least_length:
            key = line.strip(b" \t\n\v\f\r").lower()
            if len(key) >= least_length and (key.isascii() or len(key.decode()) >= least_length):
                numbers.append(number)
                hashes.append(xxhash.xxh3_128_digest(key))
    return lines, np.array(numbers, np.int64), np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _common_lines(rows: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_line_hashes(t, least_length)[2], axis=0) for t in utf8(batch.column("text"))]
            index = np.repeat(np.arange(len(found)), [len(f) for f in found])
            hashes = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()), batch.column("id").take(pa.array(index))],
                ["line", "fingerprint", "id"])

    return (map_batches(rows, hashed, "line long, fingerprint long, id long").groupBy("line", "fingerprint")
            .agg(F.count("*").alias("documents"), F.max("id").alias("last"))
            .where(F.col("documents") >= least_documents))


def _write_shards(common: DataFrame, shards: int, folder: str) -> None:
    """Writes one file for each shard that has lines."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, slices in grouped(batches, "shard"):
            table = pa.Table.from_batches(slices)
            columns = np.stack([table[name].to_numpy() for name in ("line", "fingerprint", "documents", "last")])
            # lines that share the first half of their hash would need one number: all but one stand in a list
            keys, first = np.unique(columns[0].view(np.uint64), return_index=True)
            twins = np.delete(columns, first, axis=1)
            index = MinimalPerfectHash.of(keys)
            _, fingerprints, documents, last = columns[:, first[np.argsort(index.numbers(keys))]]
            saved = io.BytesIO()
            np.savez(saved, sizes=index.sizes, fingerprints=fingerprints, documents=documents.astype(np.uint32), last=last,
                     twins=twins, **{f"level{i}": f for i, f in enumerate(index.fields)})
            write_file(f"{folder}/{shard}.npz", saved.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64())], ["shard"])

    shard = F.pmod("line", F.lit(shards))
    rows = common.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard")
    written(map_batches(rows, build, "shard long"), "shards")


class Shard:
    """The common lines of one shard: who holds each last."""

    def __init__(self, saved: bytes):
        with np.load(io.BytesIO(saved)) as arrays:
            self.index = MinimalPerfectHash([arrays[f"level{i}"] for i in range(len(arrays["sizes"]))], arrays["sizes"])
            self.fingerprints, self.last, self.twins = arrays["fingerprints"], arrays["last"], arrays["twins"]

    def dropped(self, hashes: np.ndarray, holders: np.ndarray) -> np.ndarray:
        """Which lines are common and held last by another document."""
        number = self.index.numbers(hashes[:, 0])
        known = (number >= 0) & (self.fingerprints[number] == hashes[:, 1].view(np.int64))
        drop = known & (self.last[number] != holders)
        for line, fingerprint, _, last in self.twins.T:
            drop |= (hashes.view(np.int64) == (line, fingerprint)).all(axis=1) & (holders != last)
        return drop


def drop_common_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_length: int = 20, least_documents: int = 3,
                      count_columns: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """Removes lines found in ``least_documents`` or more documents from all but the one with the largest id.

    Returns every input column with the remaining text in ``text_column``, and adds
    ``n_lines`` (before) and ``n_dropped``, named by ``count_columns``. Lines are compared without ASCII white
    space at their ends and without regard to case in A-Z; those under
    ``least_length`` characters then stay. Null and empty texts are one empty line.
    Rows that repeat an id count as documents of their own and keep or lose a line
    together. Rows with a null id are counted but never hold the line that stays; if
    no holder has an id, the line stays everywhere.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = written(_common_lines(rows, least_length, least_documents).where("last is not null"), "common_lines")
    shards, folder = max(1, -(-common.count() // SHARD_LINES)), fresh_folder(spark, "llm/line_shards")
    _write_shards(common, shards, folder)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def opened(shard: int) -> Shard | None:
            saved = read_file(f"{folder}/{shard}.npz")
            return None if saved is None else Shard(saved)

        for batch in (part for batch in batches for part in portions(batch, text_column, LOOKED_UP)):
            own = [_line_hashes(t, least_length) for t in utf8(batch.column(text_column))]
            hashes = np.concatenate([np.empty((0, 2), np.uint64), *(h for _, _, h in own)])
            ids = batch.column(id_column).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
            holders = np.repeat(ids, [len(n) for _, n, _ in own])
            drop = np.zeros(len(hashes), bool)
            shard_of = hashes[:, 0].view(np.int64) % shards if len(hashes) else np.empty(0, np.int64)
            for shard in np.unique(shard_of):
                if (common_lines := opened(int(shard))) is not None:
                    lines = np.flatnonzero(shard_of == shard)
                    drop[lines] = common_lines.dropped(hashes[lines], holders[lines])
            texts, n_lines, n_dropped, at = [], [], [], 0
            for lines, numbers, _ in own:
                gone = set(numbers[drop[at:at + len(numbers)]].tolist())
                at += len(numbers)
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
                texts.append(b"\n".join([x for i, x in enumerate(lines) if i not in gone] if gone else lines))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[text_column] = pa.array(texts, pa.binary()).cast(pa.string())
            columns |= dict(zip(count_columns, (pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()))))
            yield pa.RecordBatch.from_pydict(columns)

    kept = documents.drop(*count_columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(kept, cleaned, f"{fields}, `{count_columns[0]}` long, `{count_columns[1]}` long")
