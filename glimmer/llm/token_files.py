"""Token ids as Parquet files that can be read in part.

Documents are laid out in the order of their ids. Each row has a document's ids as a
list and says where they start within its file; a small table gives the start of each
file. Lists are dictionary-encoded, which packs an id into as many bits as the
vocabulary needs, and the whole numbers beside them are delta-encoded. Row groups and
pages are small and have indexes, so a reader that wants sizes never touches the
lists, and one that wants some documents or a stretch of tokens reads their pages only.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, portions
from glimmer.llm.token_counts import load_tokenizer
from glimmer.llm.trie_bpe import byte_letters
from glimmer.workspace import write_table

#: Bytes of text that are handed on together.
ENCODED = 1 << 20
#: How vocabularies of this family split a text.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same, but faster, for lower-cased texts without characters that ``NOT_LATIN`` finds.
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ſ]+")
NOT_LATIN = re.compile("[^\0-\x7fÀ-ſ\u2010-\u2027\u2030-\u205e]")


class WordEncoder:
    """Token ids of texts under a lower-casing vocabulary whose words end in ``</w>``, in the library's JSON format.

    The words of a text are marked with a zero byte at their ends, so that the word ends
    are bytes like others and a plain byte-pair merge loop gives the library's ids. The few
    texts with zero bytes, special strings or characters whose case or kind depends on more
    than themselves go to the library.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        specials = [token["content"] for token in saved["added_tokens"]]
        self.unusual = re.compile("|".join(["[\0\x1c-\x1f\x85Σ]", *map(re.escape, specials)]))
        letters = byte_letters()
        ids = {}
        for token, i in sorted(saved["model"]["vocab"].items(), key=lambda item: item[1]):
            if token not in specials:
                word = token.removesuffix("</w>")
                ids.setdefault(bytes(letters[c] for c in word) + b"\0" * (word != token), i)
        self.ids = np.array(list(ids.values()), np.int32)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                        mergeable_ranks={token: rank for rank, token in enumerate(ids)})

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if self.unusual.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        if NOT_LATIN.search(text):
            found = WORD.findall(unicodedata.normalize("NFC", text).lower())
        else:
            found = LATIN_WORD.findall(text.lower())
        ranks = self.merges.encode_ordinary("\0".join([*found, ""]))
        return self.ids[np.fromiter(ranks, np.int64, len(ranks))]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text", row_group_bytes: int = 32 << 20,
                      page_bytes: int = 64 << 10) -> None:
    """Writes the token ids of every row, each followed by ``end_id``, below the unused ``folder``.

    Rows lie in ascending order of their ids, null first; those that repeat an id are
    ordered by a hash of their text. Null and empty texts have the end id only. Other
    columns are left out. ``tokenizer_path`` must exist on every machine.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = ["id", "tie", "row"]  # so that no key is too large for a file, however often an id or text repeats
    laid_out = (rows.withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
                .repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, offset = WordEncoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.int32)
        for part in (part for batch in batches for part in portions(batch, "text", ENCODED)):
            ids = [np.append(encoder.encode(text), end) for text in part.column("text").to_pylist()]
            sizes = np.array([len(own) for own in ids], np.int64)
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                             pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.full(len(ids), file), pa.int32()), pa.array(offset + ends - sizes),
                 pa.array(sizes), lists], ["id", "file", "offset", "n_tokens", "tokens"])
            offset += int(ends[-1])

    found = map_batches(laid_out, encoded, f"id {rows.schema['id'].dataType.simpleString()}, file int, offset long, "
                                           "n_tokens long, tokens array<int>")
    (found.write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true").parquet(f"{folder}/documents"))
    files = (documents.sparkSession.read.parquet(f"{folder}/documents").groupBy("file")
             .agg(F.sum("n_tokens").alias("file_tokens")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    write_table(files.withColumn("file_start", F.coalesce(F.sum("file_tokens").over(before), F.lit(0))),
                f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document; ``start`` counts the ids of all documents before it.

    Only the selected columns are read, and filters on ``id`` skip row groups and pages.
    """
    files = spark.read.parquet(f"{folder}/files").select("file", "file_start")
    return (spark.read.parquet(f"{folder}/documents").join(files, "file")
            .select("id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "tokens"))


def read_token_range(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """(id, start, tokens) of the documents with ids at the positions from ``first`` to before ``last``, cut to these."""
    files = spark.read.parquet(f"{folder}/files")
    ends = (files.where((F.col("file_start") < last) & (F.col("file_start") + F.col("file_tokens") > first))
            .agg(F.min(F.struct("file", "file_start")).alias("low"), F.max(F.struct("file", "file_start")).alias("high"))
            .first())
    found = spark.read.parquet(f"{folder}/documents")
    if ends["low"] is None or first >= last:
        wanted = found.where(F.lit(False))
    else:
        low, high = ends["low"], ends["high"]
        wanted = found.where(
            F.col("file").between(low["file"], high["file"])
            & ((F.col("file") > low["file"]) | (F.col("offset") + F.col("n_tokens") > first - low["file_start"]))
            & ((F.col("file") < high["file"]) | (F.col("offset") < last - high["file_start"])))
    start = F.col("file_start") + F.col("offset")
    skipped = F.greatest(F.lit(first) - start, F.lit(0))
    kept = F.least(F.lit(last) - start, F.col("n_tokens")) - skipped
    return (wanted.join(files, "file")
            .select("id", (start + skipped).alias("start"),
                    F.slice("tokens", (skipped + 1).cast("int"), kept.cast("int")).alias("tokens")))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(id, start, n_tokens, crc32) of ``read_token_files``: n_tokens and crc32 are those of the lists themselves."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            ids = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "crc32"])

    return map_batches(tokens.select("id", "start", "tokens"), summed,
                       f"id {tokens.schema['id'].dataType.simpleString()}, start long, n_tokens long, crc32 long")
