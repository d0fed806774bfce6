"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers encode a whole text. Where a token of each ends at the same byte and
the next ones both start with a space, the text is cut: what lies between two cuts is a
window, and equal windows (the same ids on both sides) are aligned once and remembered.
Within a window, shared ends cut tokens into groups, and every overlap is a link.

How often each pair of ids is linked in the corpus comes from one count over all
documents. The most frequent pairs go to all tasks in arrays of bounded size; a
document's other pairs are joined to their counts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, most_frequent, portions, utf8, written
from glimmer.llm.words import mixed

#: How byte-level vocabularies of this family split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together.
ALIGNED = 1 << 20
#: Stands between the packed ids of a window's two sides.
BETWEEN = np.int32(-1).tobytes()
#: Pairs that every task holds.
FREQUENT = 1 << 20


def _distinct_runs(*sides: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One of each distinct run of ids, and for every run its place among those.

    Each side gives all its ids and the ends of its runs, none of them empty; runs are
    equal if they are so on every side. Equal hashes are confirmed on the ids.
    """
    count = len(sides[0][1])
    hashes, placed = np.zeros(count, np.uint64), []
    for ids, ends in sides:
        starts = np.append(0, ends[:-1])
        at = np.arange(len(ids)) - np.repeat(starts, ends - starts)
        hashes = mixed(hashes + np.add.reduceat(mixed((at << 32 | ids).astype(np.uint64)), starts))
        placed.append((ids, starts, ends - starts, at))
    _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
    alike = first[of]
    for ids, starts, sizes, at in placed:
        if (sizes != sizes[alike]).any() or (ids != ids[np.repeat(starts[alike], sizes) + at]).any():
            return np.arange(count), np.arange(count)
    return first, of


class Windows:
    """Alignments of windows, remembered by their ids on both sides."""

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a_sizes, self.b_sizes = a_sizes, b_sizes
        #: Each id with each mark that can follow it in a printed window; a window ends with a line break.
        self.printed = [f"{i}{mark}" for sizes, marks in ((a_sizes, ",|"), (b_sizes, ",;\n"))
                        for i in range(len(sizes)) for mark in marks]
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        #: The groups of each window in print, its pairs, and where these start.
        self.groups: list[str] = []
        self.pairs, self.starts = np.empty(0, np.int64), np.zeros(1, np.int64)

    def numbers(self, a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """The number of each window, given all ids of both sides and where its own end; new windows are aligned now."""
        first, of = _distinct_runs((a, a_cuts), (b, b_cuts))
        a_packed, b_packed = a.tobytes(), b.tobytes()
        places = [(4 * x[first]).tolist() for cuts in (a_cuts, b_cuts) for x in (np.append(0, cuts), cuts)]
        keys = [a_packed[p:q] + BETWEEN + b_packed[r:s] for p, q, r, s in zip(*places)]
        if new := [key for key in dict.fromkeys(keys) if key not in self.known]:
            self._align(new)
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[of]

    def _align(self, new: list[bytes]) -> None:
        ids = np.frombuffer(b"".join([key + BETWEEN for key in new]), np.int32).astype(np.int64)
        breaks = np.flatnonzero(ids == -1)
        lengths = np.diff(breaks, prepend=-1)
        is_a = np.repeat(np.arange(len(breaks)) % 2 == 0, lengths)
        a, b = ids[is_a & (ids >= 0)], ids[~is_a & (ids >= 0)]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        window_ends = a_ends[np.cumsum(lengths[::2] - 1) - 1]
        # between two neighbouring ends, whichever side they are on, one token of each side overlap
        ends = np.union1d(a_ends, b_ends)
        pairs = b[np.searchsorted(b_ends, ends)] << 32 | a[np.searchsorted(a_ends, ends)]
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        closing = (group_ends[b_group] == b_ends).astype(np.int64)
        closing[np.searchsorted(b_ends, window_ends)] = 2
        marked = np.concatenate([2 * a + (group_ends[a_group] == a_ends), 2 * len(self.a_sizes) + 3 * b + closing])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += "".join(map(self.printed.__getitem__, marked[order].tolist())).split("\n")[:-1]
        self.starts = np.append(self.starts, len(self.pairs) + np.searchsorted(ends, window_ends) + 1)
        self.pairs = np.append(self.pairs, pairs)


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (a file of ranks) with those of a piece model."""

    def __init__(self, ranks_path: str, pieces_path: str, remembered: int = 200_000):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # the encoder needs a special string to look for; none is allowed, so all are plain text
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                   special_tokens={"<|end|>": max(ranks.values()) + 1})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_tokens[rank] = token
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_tokens, self.b_tokens))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in x]) for x in (self.a_tokens, self.b_tokens))
        self.windows, self.remembered = Windows(self.a_sizes, self.b_sizes), remembered

    def align(self, texts: list[bytes | None]) -> tuple[list[np.ndarray], list[list[int]], list[np.ndarray], list[str]]:
        """Ids on both sides, linked pairs (second id << 32 | first id) and printed groups of each text."""
        plain = [(text or b"").decode() for text in texts]
        a = [self.a.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int32) for text in plain]
        b = self.b.encode(plain, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + (text or b"")
            # byte-level tokens can only leave bytes out; pieces may also change them
            if (not text or self.a_sizes[a[i]].sum() != len(whole)
                    or b"".join(map(self.b_tokens.__getitem__, b[i])) != whole):
                a[i], b[i] = a[i][:0], []
        a_ids, b_ids = np.concatenate(a), np.array(list(chain.from_iterable(b)), np.int32)
        # every text starts with a space on both sides, so texts are cut from each other like words
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        if not len(a_ids):
            return a, b, [np.empty(0, np.int64)] * len(texts), [""] * len(texts)
        b_of = np.searchsorted(b_ends, a_ends)
        shared = np.flatnonzero(b_ends[b_of] == a_ends)
        cut = (np.append(self.a_spaced[a_ids], True)[shared + 1] & np.append(self.b_spaced[b_ids], True)[b_of[shared] + 1])
        a_cuts, b_cuts = shared[cut] + 1, b_of[shared[cut]] + 1
        if len(self.windows.groups) > self.remembered:
            self.windows.clear()
        windows = self.windows.numbers(a_ids, a_cuts, b_ids, b_cuts)
        starts = self.windows.starts[windows]
        sizes = self.windows.starts[windows + 1] - starts
        link_ends = np.cumsum(sizes)
        links = self.windows.pairs[np.arange(link_ends[-1]) + np.repeat(starts - link_ends + sizes, sizes)]
        text_ends = np.searchsorted(a_cuts, np.cumsum([len(own) for own in a]), side="right").tolist()
        printed, pairs, printed_windows, at = [], [], list(map(self.windows.groups.__getitem__, windows.tolist())), 0
        link_at = np.concatenate([[0], link_ends])
        for end in text_ends:
            printed.append(";".join(printed_windows[at:end]))
            pairs.append(links[link_at[at]:link_at[end]])
            at = end
        return a, b, pairs, printed


def align_documents(documents: DataFrame, ranks_path: str, pieces_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(row, id, n_a, n_b, n_groups, groups_sha256, pairs, times) of every row.

    A space is put before each text, as the piece model does itself. ``pairs`` holds the
    linked ids in ascending order (second id << 32 | first id) and ``times`` how often
    each is linked. ``groups_sha256`` is the digest of the groups' ids, written like
    ``1,2|3;4|5,6``. Special strings are plain text. Null and empty texts, and those that
    a vocabulary can't give back byte by byte, have no tokens and the digest ''. Rows that
    repeat an id stay apart by ``row``. Both paths must exist on every machine.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                            F.col(text_column).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks_path, pieces_path)
        for part in (part for batch in batches for part in portions(batch, "text", ALIGNED)):
            a, b, links, groups = aligner.align(utf8(part.column("text")))
            found = [np.unique(own, return_counts=True) for own in links]
            ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in found)]), pa.int32())
            pairs, times = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), pa.array(map(len, a), pa.int64()), pa.array(map(len, b), pa.int64()),
                 pa.array([text.count("|") for text in groups], pa.int64()),
                 pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]),
                 pa.ListArray.from_arrays(ends, pa.array(pairs)),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                ["row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return map_batches(rows, aligned, f"row long, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, "
                                      "n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def _counted_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, times): how often each pair is linked in all documents."""
    held = 1 << 20

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, of = np.unique(np.concatenate([p for p, _ in gathered]), return_inverse=True)
            return pairs, np.bincount(of, np.concatenate([t for _, t in gathered])).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(gathered[0][0]), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[start:start + 50_000]) for x in gathered[0]], ["pair", "times"])

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                gathered.append(tuple(part.column(c).flatten().to_numpy() for c in ("pairs", "times")))
                size += len(gathered[-1][0])
                if size > 2 * held:
                    gathered = [merged()]
                    size = len(gathered[0][0])
                    if size > held:
                        yield from rows()
                        gathered, size = [], 0
        if gathered:
            gathered = [merged()]
            yield from rows()

    return (map_batches(aligned.select("pairs", "times"), added, "pair long, times long")
            .groupBy("pair").agg(F.sum("times").alias("times")))


def link_statistics(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to the rows of ``align_documents`` and drops their pairs.

    A pair's count is how often all documents link it. ``n_best`` counts the links whose
    count is the highest of all with the same second id, ties included; ``count_sum``
    adds up the counts of all links.
    """
    aligned = written(aligned, "aligned_tokens")
    second = F.shiftright("pair", 32)
    counts = written(_counted_pairs(aligned), "linked_pairs")
    most = counts.groupBy(second.alias("second")).agg(F.max("times").alias("most"))  # one row for each id
    pairs = written(counts.join(F.broadcast(most), second == F.col("second"))
                    .select("pair", F.col("times").alias("times"), (F.col("times") == F.col("most")).alias("best")), "pairs")
    frequent = most_frequent(pairs, FREQUENT).orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (frequent["pair"].to_numpy(np.int64), frequent["times"].to_numpy(np.int64), frequent["best"].to_numpy(bool)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for part in (batch.slice(start, 512) for batch in batches for start in range(0, batch.num_rows, 512)):
            lists = part.column("pairs")
            ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            own, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
            found = known[at] == own if len(known) else np.zeros(len(own), bool)

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

            weight = np.where(found, times, 0)
            rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
            plain = [part.column(c) for c in ("row", "id", "n_a", "n_b", "n_groups", "groups_sha256")]
            sums = [total(times), total(weight * best[at]), total(weight * counts[at])] if len(known) else [
                total(times), np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*plain, *map(pa.array, sums), pa.ListArray.from_arrays(rest, pa.array(own[~found])),
                 pa.ListArray.from_arrays(rest, pa.array(times[~found]))],
                ["row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum", "pairs", "times"])

    fields = {f.name: f.dataType.simpleString() for f in aligned.schema}
    partial = written(map_batches(
        aligned, summed, ", ".join(f"{c} {fields[c]}" for c in ("row", "id", "n_a", "n_b", "n_groups", "groups_sha256"))
        + ", n_links long, n_best long, count_sum long, pairs array<long>, times array<long>"), "partial_links")
    others = (partial.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("own"))
              .select("row", F.col("own.pairs").alias("pair"), F.col("own.times").alias("own"))
              .join(pairs, "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("own")).otherwise(0)).alias("more_best"),
                   F.sum(F.col("own") * F.col("times")).alias("more_count")))
    return (partial.drop("pairs", "times").join(others, "row", "left")
            .select("id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256"))
