"""Probabilities of words after the word before them, from counts that grow with the corpus.

Spark counts the word pairs of all texts. Texts fall into two halves by their
content, and a text is scored with the counts of the other half: its own pairs, and
those of its exact copies, say nothing about it. What only one half has can't be
found by the other, so only the rest is kept, by shard, in sorted arrays in the
shared folder, where tasks look words up.

Most pairs of a corpus are rare, so there are nearly as many as words. They are
shuffled as sorted numbers, of which only the compressed differences are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, portions, read_file, utf8, write_file, written
from glimmer.llm.words import hashed_words
from glimmer.workspace import fresh_folder

#: Bits of a word's hash that tell words apart.
WORD_BITS = 31
WORD = (1 << WORD_BITS) - 1
#: Words of text for each shard of pairs, at most.
SHARD_WORDS = 1 << 22
#: Words that a counting task gathers before it adds up equal pairs.
GATHERED = 1 << 22
DISCOUNT = 0.75
#: What is known of a word in each half: how often it comes before another, and how many different words follow and precede it.
TIMES, AFTER, BEFORE = 0, 2, 4
COUNTS = "shard int, size int, keys binary, times binary"


def half(text: bytes) -> int:
    """The half of the corpus that a text and its exact copies belong to."""
    return xxhash.xxh3_64_intdigest(text) & 1


def words_before(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The word before each word, 0 at the start of a text; ``sizes`` has the number of words of each text."""
    before = np.concatenate([[0], words[:-1]])[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return before


def pair_keys(before: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """A number for each word pair, whose highest ``bits`` of 62 are its shard.

    The shard depends on both words, so the pairs of a frequent word lie in all shards. Within
    a shard, pairs are in the order of their first word.
    """
    low = WORD_BITS - bits
    return ((before ^ words) >> low) << (2 * WORD_BITS - bits) | before << low | words & ((1 << low) - 1)


def paired_words(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two words of each of ``pair_keys``."""
    low = WORD_BITS - bits
    before = keys >> low & WORD
    return before, (keys >> (2 * WORD_BITS - bits) ^ before >> low) << low | keys & ((1 << low) - 1)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of ``times`` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of equal weight side by side."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def packed_counts(keys: np.ndarray, times: np.ndarray, shift: int) -> Iterator[pa.RecordBatch]:
    """A row for each shard that has some of the sorted ``keys``; a key's shard is what is left of it after ``shift``."""
    shards, starts = np.unique(keys >> shift, return_index=True)
    for shard, start, end in zip(shards.tolist(), starts, [*starts[1:], len(keys)]):
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "size": pa.array([end - start], pa.int32()),
             "keys": [_packed(np.diff(keys[start:end], prepend=0))], "times": [_packed(times[start:end])]})


def unpacked_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All counts of the batches' rows, those of equal keys added up."""
    keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        for size, own, counted in zip(*(batch.column(c).to_pylist() for c in ("size", "keys", "times"))):
            keys.append(np.cumsum(_unpacked(own, size)))
            times.append(_unpacked(counted, size))
    return summed(np.concatenate(keys), np.concatenate(times))


def count_pairs(documents: DataFrame, bits: int) -> DataFrame:
    """How often each half of the texts has each word pair, as packed counts of ``pair_keys * 2 + half``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def added() -> Iterator[pa.RecordBatch]:
            keys, times = np.unique(np.concatenate(gathered), return_counts=True)
            gathered.clear()
            yield from packed_counts(keys, times, 2 * WORD_BITS + 1 - bits)

        for part in (part for batch in batches for part in portions(batch, "text", 1 << 20)):
            texts = [text or b"" for text in utf8(part.column("text"))]
            hashes, sizes = hashed_words(texts)
            words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
            halves = np.repeat([half(text) for text in texts], sizes)
            gathered.append(pair_keys(words_before(words, sizes), words, bits) << 1 | halves)
            size += len(words)
            if size > GATHERED:
                yield from added()
                size = 0
        if size:
            yield from added()

    return map_batches(documents.select("text"), counted, COUNTS)


def _save(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Writes sorted keys and a row of ``values`` for each, in as few bytes as the largest value needs."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    batch = pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, values.T)], ["key", *map(str, range(values.shape[1]))])
    saved = pa.BufferOutputStream()
    with pa.ipc.new_stream(saved, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    write_file(path, saved.getvalue())


def _values(folder: str, keys: np.ndarray, shift: int, width: int) -> np.ndarray:
    """The saved row of values of each key; zeros for unknown keys."""
    result = np.zeros((len(keys), width), np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    shards, starts = np.unique(keys >> shift, return_index=True)
    for shard, start, end in zip(shards, starts, [*starts[1:], len(keys)]):
        if (saved := read_file(f"{folder}/{shard}.arrow")) is None:
            continue
        known, *columns = (c.to_numpy() for c in pa.ipc.open_stream(saved).read_next_batch().columns)
        place = np.minimum(np.searchsorted(known, keys[start:end]), len(known) - 1)
        found = np.flatnonzero(known[place] == keys[start:end])
        result[order[start:end][found]] = np.stack([c[place[found]] for c in columns], axis=1)
    return result


class WordPairs:
    """Interpolated Kneser-Ney probabilities of words, resting on those of their spelling."""

    def __init__(self, documents: DataFrame, n_words: int):
        """Counts the pairs in the ``text`` of all documents, which have about ``n_words`` words."""
        self.bits = bits = min(20, max(0, (n_words - 1) // SHARD_WORDS).bit_length())
        self.folder = folder = fresh_folder(documents.sparkSession, "llm/word_pairs")
        word_shift = WORD_BITS + 3 - bits

        def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Saves the pairs that both halves have; returns what all pairs say of their words."""
            keys, times = unpacked_counts(batches)
            if not len(keys):
                return
            first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
            pairs = keys[first] >> 1
            counts = np.stack([np.add.reduceat(np.where(keys & 1 == side, times, 0), first) for side in (0, 1)], axis=1)
            both = counts.all(axis=1)
            if both.any():
                _save(f"{folder}/pairs/{pairs[both][0] >> (2 * WORD_BITS - bits)}.arrow", pairs[both], counts[both])
            before, words = paired_words(keys >> 1, bits)
            side = keys & 1
            kinds = np.unique(np.concatenate([before << 3 | AFTER + side, words << 3 | BEFORE + side]), return_counts=True)
            start = np.flatnonzero(np.diff(before, prepend=-1))
            seen = np.concatenate([before[start] << 3 | TIMES + i for i in (0, 1)])
            often = np.add.reduceat(counts, np.searchsorted(first, start)).T.ravel()
            yield from packed_counts(*summed(np.concatenate([kinds[0], seen[often > 0]]),
                                             np.concatenate([kinds[1], often[often > 0]])), word_shift)

        def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Saves the words that both halves have; returns the number of pairs and of second words in each half."""
            keys, times = unpacked_counts(batches)
            if not len(keys):
                return
            words, of = np.unique(keys >> 3, return_inverse=True)
            counts = np.zeros((len(words), 6), np.int64)
            counts[of, keys & 7] = times
            both = ((counts[:, TIMES:TIMES + 2] + counts[:, BEFORE:BEFORE + 2]) > 0).all(axis=1)
            if both.any():
                _save(f"{folder}/words/{words[both][0] >> (WORD_BITS - bits)}.arrow", words[both], counts[both])
            preceded = counts[:, BEFORE:BEFORE + 2]
            yield pa.RecordBatch.from_pydict({name: [int(n)] for name, n in zip(
                ("pairs0", "pairs1", "kinds0", "kinds1"), [*preceded.sum(axis=0), *(preceded > 0).sum(axis=0)])})

        sums = ("pairs0", "pairs1", "kinds0", "kinds1")
        counts = map_batches(count_pairs(documents, bits).repartitionById(1 << bits, F.col("shard")), merge_pairs, COUNTS)
        totals = written(map_batches(counts.repartitionById(1 << bits, F.col("shard")), merge_words,
                                     ", ".join(f"{name} long" for name in sums)), "word_totals")
        totals = totals.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in sums)).first()
        self.pairs, self.kinds = np.array(totals[:2]), np.array(totals[2:])

    def log_probabilities(self, words: np.ndarray, sizes: np.ndarray, halves: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Of each word after the one before it, by the half of the corpus that its text is not in.

        ``sizes`` and ``halves`` are those of the texts; ``spelling`` has the log
        probabilities of the words' letters.
        """
        other, before = np.repeat(1 - halves, sizes), words_before(words, sizes)
        distinct, of = np.unique(np.concatenate([[0], words]), return_inverse=True)
        known = _values(f"{self.folder}/words", distinct, WORD_BITS - self.bits, 6)
        word = of[1:]
        before_of = words_before(word, sizes)  # 0 marks a start here too, as the least of the distinct words
        found = _values(f"{self.folder}/pairs", pair_keys(before, words, self.bits), 2 * WORD_BITS - self.bits, 2)
        with np.errstate(divide="ignore"):
            pairs = np.maximum(self.pairs, 1)
            share = np.maximum(known[word, BEFORE + other] - DISCOUNT, 0) / pairs[other]
            rest = np.where(self.pairs > 0, DISCOUNT * self.kinds / pairs, 1)
            result = np.logaddexp(np.log(share), np.log(rest)[other] + spelling)
            often = known[before_of, TIMES + other]
            times = np.maximum(often, 1)
            share = np.maximum(found[np.arange(len(words)), other] - DISCOUNT, 0) / times
            rest = np.where(often > 0, DISCOUNT * known[before_of, AFTER + other] / times, 1)
            return np.logaddexp(np.log(share), np.log(rest) + result)
