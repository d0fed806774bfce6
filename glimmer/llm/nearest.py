"""Nearest neighbours by inner product over several shifted Hilbert orderings.

Every vector is projected to a few dimensions, several times over and each time
with another rotation and shift, and placed on a Hilbert curve. Spark sorts the
rows of each curve by range; a query is compared with the rows whose positions
lie within a window of its own, on every curve, and the best rows of all windows
are merged. The window is not guessed: a bounded sample of queries is answered
exhaustively, and the window becomes the smallest one that would have found the
wanted share of their true neighbours. Well-clustered vectors get narrow
windows, evenly spread ones wide windows, and recall holds for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, spread, vectors, written

CURVES = 8
DIMENSIONS = 3
BITS = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer cells (rows of coordinates below ``2**bits``) on a Hilbert curve."""
    axes = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        for i in range(len(axes)):
            inside = (axes[i] & bit) != 0
            swap = np.where(inside, 0, (axes[0] ^ axes[i]) & (bit - 1))
            axes[0] ^= np.where(inside, bit - 1, swap)
            axes[i] ^= swap
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    bit = top
    while bit > 1:
        flip ^= np.where(axes[-1] & bit, bit - 1, 0)
        bit >>= 1
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that can take part, one row per id.

    Left out: null ids; vectors that are null, empty, all zero or hold a null or
    non-finite component. Of several rows with one id the greatest vector stays.
    """
    v = F.col(vector_column)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return (rows.where(F.col(id_column).isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))
            .groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.max(v.cast("array<double>")).alias("vector")))


def _best(queries: np.ndarray, query_ids: np.ndarray, batches: Iterator[pa.RecordBatch], k: int,
          ) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of ``batches`` for each query; ties go to the smaller id."""
    n = len(queries)
    scores, ids = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
    for batch in batches:
        data, data_ids = vectors(batch.column("vector")), batch.column("id").to_numpy()
        for start in range(0, n, 1024):
            part = slice(start, start + 1024)
            found = queries[part] @ data.T
            if found.shape[1] > k:  # all rows that tie with the k-th score must stay in reach
                least = -np.partition(-found, k - 1, axis=1)[:, k - 1]
                least = np.maximum(least, scores[part, -1])
            else:
                least = scores[part, -1]
            rows, columns = np.nonzero(found >= least[:, None])
            all_rows = np.concatenate([np.repeat(np.arange(len(found)), k), rows])
            all_scores = np.concatenate([scores[part].ravel(), found[rows, columns]])
            all_ids = np.concatenate([ids[part].ravel(), data_ids[columns]])
            order = np.lexsort((all_ids, -all_scores, all_rows))
            starts = np.searchsorted(all_rows[order], np.arange(len(found)))
            kept = order[(starts[:, None] + np.arange(k)).ravel()]
            scores[part], ids[part] = all_scores[kept].reshape(-1, k), all_ids[kept].reshape(-1, k)
    real = np.isfinite(scores).ravel()
    if real.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, k)[real]), pa.array(ids.ravel()[real]), pa.array(scores.ravel()[real])],
            ["query", "id", "score"])


def _curve_keys(rows: DataFrame, width: int, scale: float, curves: int, dimensions: int, seed: int) -> DataFrame:
    """One row per row and curve, with its ``key`` there.

    Inner products favour long vectors, so each data vector gets one more
    component that brings it to the length ``scale``, and queries get 0 there:
    the largest inner product is then also the smallest angle.
    """
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(width + 1, min(dimensions, width + 1))))[0] for _ in range(curves)]
    shifts = [random.uniform(0, 1, size=turn.shape[1]) for turn in turns]
    reach = 4 / np.sqrt(width + 1)  # components of a rotated unit vector rarely exceed four deviations
    bits = min(BITS, 62 // turns[0].shape[1])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = vectors(batch.column("vector"))
            if not len(data):
                continue
            lengths = np.linalg.norm(data, axis=1)
            searches = batch.column("search").to_numpy(zero_copy_only=False)
            rest = np.where(searches, 0, np.sqrt(np.maximum(scale**2 - lengths**2, 0)))
            unit = np.column_stack([data, rest]) / np.where(searches, lengths, scale)[:, None]
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                cells = (np.clip(unit @ turn / reach, -1, 1) + 1 + shift) / 3 * (2**bits - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(data), curve, np.int32)), pa.array(hilbert_keys(cells, bits)),
                     *(batch.column(c) for c in ("id", "search", "vector"))],
                    ["curve", "key", "id", "search", "vector"])

    return map_batches(rows, keyed, "curve int, key long, id long, search boolean, vector array<double>")


def _positions(keyed: DataFrame, name: str) -> DataFrame:
    """Adds ``position``, the rank of a row among all rows sorted by curve and key."""
    ordered = written(keyed.repartitionByRange("curve", "key", "id", "search")
                      .sortWithinPartitions("curve", "key", "id", "search")
                      .withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    offsets = (ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
               .select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("offset")))
    return (ordered.withColumn("part", part).join(offsets, "part")
            .withColumn("position", F.col("offset") + F.col("at").bitwiseAND(F.lit(2**33 - 1))))


def _window(placed: DataFrame, data: DataFrame, k: int, recall: float, sample: int) -> int:
    """The half-width, in positions, that finds the share ``recall`` of a query sample's true neighbours."""
    chosen = (placed.where("search and curve = 0").orderBy(spread("id"), "id").limit(sample)
              .select("id", "vector").collect())
    if not chosen:
        return 0
    query_ids, queries = np.array([r.id for r in chosen]), np.array([r.vector for r in chosen])

    def exhaustive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _best(queries, query_ids, batches, k)

    best = (map_batches(data, exhaustive, "query long, id long, score double")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
            .where(F.col("rank") <= k).select("query", "id"))
    sides = placed.select("curve", "position", F.col("id"), "search")
    gaps = (best.join(sides.where("not search").drop("search"), "id")
            .join(sides.where("search").select("curve", F.col("id").alias("query"), F.col("position").alias("own")),
                  ["query", "curve"])
            .groupBy("query", "id").agg(F.min(F.abs(F.col("position") - F.col("own"))).alias("gap")))
    return int(gaps.agg(F.expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY gap)")).first()[0] or 0) + 1


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int, id_column: str = "id",
                       vector_column: str = "vector", recall: float = 0.96, sample: int = 128,
                       curves: int = CURVES, dimensions: int = DIMENSIONS, stretch: int = 16384,
                       seed: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    ``rows`` and ``queries`` hold an id and a vector. The length that most rows have
    counts (the greater, if two are as frequent); vectors of another length take no
    part. A query never finds the row with its own id. Returns (query_id, rank from 1, id, score),
    ties by smaller id, all other rows if there are ``k`` or fewer. Scores are exact
    double-precision inner products. ``sample`` queries, answered exhaustively, set
    the window so that the share ``recall`` of true neighbours is expected.

    Rows with an unusable vector or a null id take no part (see ``usable``). Equal
    vectors are searched once: only their ``k + 1`` smallest ids can appear in any
    answer, so a vector shared by very many rows costs no more than another.
    """
    data = written(usable(rows, id_column, vector_column).withColumn("copy", F.sha2(F.to_json("vector"), 256)),
                   "vectors")
    asked = written(usable(queries, id_column, vector_column)
                    .withColumn("copy", F.sha2(F.to_json("vector"), 256)), "queries")
    length = F.size("vector")
    bounds = (data.groupBy(length.alias("length"))
              .agg(F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
              .orderBy(F.desc("rows"), F.desc("length")).first())
    if bounds is None:
        return data.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))

    data, asked = (part.where(length == bounds["length"]) for part in (data, asked))
    members = (data.select("copy", "id")
               .withColumn("nth", F.row_number().over(Window.partitionBy("copy").orderBy("id")))
               .where(F.col("nth") <= k + 1))
    first = members.where("nth = 1").select("id")
    distinct = data.join(first, "id", "left_semi").select("id", "vector", F.lit(False).alias("search"))
    searches = asked.groupBy("copy").agg(F.min("id").alias("query"))
    searched = (asked.join(searches.select(F.col("query").alias("id")), "id", "left_semi")
                .select("id", "vector", F.lit(True).alias("search")))

    placed = _positions(_curve_keys(distinct.unionByName(searched), bounds["length"],
                                    float(np.sqrt(bounds["square"])) * (1 + 1e-12), curves, dimensions, seed), "curves")
    width = _window(placed, distinct, k + 1, recall, sample)

    position = F.col("position")
    in_reach = F.when(F.col("search"), F.array(F.floor(position / stretch))).otherwise(
        F.sequence(F.floor((position - width) / stretch), F.floor((position + width) / stretch)))
    windows = (placed.withColumn("group", F.explode(in_reach)))
    occupied = windows.where("search").select("curve", "group").distinct()
    windows = (windows.join(occupied, ["curve", "group"], "left_semi")
               .select(F.concat_ws(":", "curve", "group").alias("window"), "search", "id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from glimmer.llm.tasks import grouped

        for _, slices in grouped(batches, "window"):
            own_ids, own, rest = [], [], None
            for piece in slices:
                count = int(np.sum(piece.column("search").to_numpy(zero_copy_only=False)))
                if count:
                    own_ids.append(piece.column("id").to_numpy()[:count])
                    own.append(vectors(piece.column("vector").slice(0, count)))
                if count < piece.num_rows:
                    rest = piece.slice(count)
                    break
            if rest is not None and own:
                def remaining(head=rest, tail=slices):
                    yield head
                    yield from tail
                yield from _best(np.concatenate(own), np.concatenate(own_ids), remaining(), k + 1)
            for _ in slices:
                pass

    found = map_batches(windows.repartition("window").sortWithinPartitions("window", F.desc("search")), search,
                        "query long, id long, score double")
    # one row per window and curve can repeat a neighbour: keep it once
    merged = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    best = (merged.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
            .where(F.col("nth") <= k + 1).select("query", "id", "score"))
    copies = members.join(members.where("nth = 1").select("copy", F.col("id").alias("first")), "copy")
    answers = (best.withColumnRenamed("id", "first").join(copies.select("first", "id"), "first")
               .withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
               .where(F.col("nth") <= k + 1).select("query", "id", "score"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.select(F.col("id").alias("query_id"), "copy").join(searches, "copy").join(answers, "query")
            .where(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
