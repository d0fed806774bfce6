"""Token counts without token ids: pieces per distinct pre-token, summed over each document.

A pre-token is what stands between ASCII white space. One pass counts all
pre-tokens of the corpus; each distinct one is split into pieces once. A second
pass sums the pieces per document: the most frequent pre-tokens, at most
``FREQUENT`` of them, come from a broadcast map, which keeps hot words out of the
shuffle, and the others are joined as (pre-token, frequency) rows of a document.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glimmer.llm.tasks import map_batches, most_frequent, portions, utf8, written

FREQUENT = 1 << 17
#: Longer pre-tokens are always joined, so the broadcast map has a fixed size.
FREQUENT_BYTES = 64
#: Distinct pre-tokens that a task counts before it hands them on.
HELD = 1 << 17
#: Bytes of text that are looked up together.
LOOKED_UP = 1 << 20


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path``; refuses one whose tokens reach across white space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks use all cores, and each thread would keep memory
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("to", "be", "to be", " to\n\tbe ")]
    if not ids[0] + ids[1] == ids[2] == ids[3]:
        raise ValueError(f"{path}: white space has tokens, so its pre-tokens can't be counted apart")
    return tokenizer


def _pre_tokens(documents: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            words = list(counts)
            for start in range(0, len(words), 10_000):
                part = words[start:start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.binary()), pa.array([counts[w] for w in part], pa.int64())], ["word", "times"])
            counts.clear()

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column("text")):
                if text:
                    counts.update(text.split())
                    if len(counts) > HELD:
                        yield from rows()
        yield from rows()

    return (map_batches(documents.select("text"), counted, "word binary, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def _pieces(words: DataFrame, tokenizer_path: str) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for part in (part for start in range(0, batch.num_rows, 2000)
                         for part in portions(batch.slice(start, 2000), "word", LOOKED_UP)):
                found = tokenizer.encode_batch_fast(part.column("word").cast(pa.string()).to_pylist(),
                                                    add_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("word"), part.column("times"), pa.array([len(x) for x in found], pa.int32())],
                    ["word", "times", "pieces"])

    return map_batches(words, split, "word binary, times long, pieces int")


def _frequent(pieces: DataFrame) -> dict[bytes, int]:
    """The pieces of the most frequent pre-tokens."""
    rows = most_frequent(pieces.where(F.length("word") <= FREQUENT_BYTES), FREQUENT).select("word", "pieces").toPandas()
    return dict(zip(map(bytes, rows["word"]), rows["pieces"].tolist()))


def token_counts(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 2048) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row, repeated ids included.

    Counts equal the tokenizer's own for the whole text, without added begin and end
    tokens; special strings in a text count as the one token they stand for. Null
    and empty texts have none. ``tokenizer_path`` must exist on every machine.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = written(_pieces(_pre_tokens(rows), tokenizer_path), "pieces")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(pieces))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for part in (part for batch in batches for part in portions(batch, "text", LOOKED_UP)):
            sizes, sums, words, counts, ends = [], [], [], [], [0]
            for text in utf8(part.column("text")):
                total = 0
                for word, times in Counter((text or b"").split()).items():
                    if (count := known.get(word)) is None:
                        words.append(word)
                        counts.append(times)
                    else:
                        total += count * times
                sizes.append(len(text or b""))
                sums.append(total)
                ends.append(len(words))
            rest = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)], ["id", "n_bytes", "known", "rest"])

    id_type = rows.schema["id"].dataType.simpleString()
    partial = written(map_batches(rows, summed, f"id {id_type}, n_bytes long, known long, "
                                                "rest array<struct<word: binary, times: long>>")
                      .withColumn("row", F.monotonically_increasing_id()), "partial_counts")
    others = (partial.select("row", F.inline("rest")).join(pieces.select("word", "pieces"), "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others")))
    tokens = F.col("known") + F.coalesce("others", F.lit(0))
    return (partial.drop("rest").join(others, "row", "left")
            .select("id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit")))
