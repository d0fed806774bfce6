"""Near-duplicate texts: one-permutation MinHash, banded buckets, star-shaped comparison.

1. One pass reads each text's set of word runs and keeps a sketch: the hashes are
   dealt into bins by their leading bits, the least hash of a bin is its value, and
   an empty bin borrows from the first filled bin in an order of its own (optimal
   densification). Runs of bins form bands; equal bands put texts in one bucket.
2. Equal sets are one node from here on, so exact copies cost nothing further.
3. A bucket links its members to one hub, never to each other: the member whose
   bands are the most widely shared, which for edited copies is the text closest to
   their common original. All texts tied to a hub form a star.
4. The full sets of a star are compared with exact counts. A text outside the hub's
   component is held against every member of the star, so each link between two
   texts that share a bucket takes effect. Stars over a size are compared in
   bounded parts, and what stays loose in one part is held against the others.
5. Components of the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.graph import connected_components
from glimmer.llm.tasks import grouped, map_batches, spread, utf8, written
from glimmer.llm.words import WordHashes, mixed, shingles

BANDS = 32
BAND_BINS = 4
#: Hashes that one comparison task holds at most, with a surcharge for each text.
PART_WEIGHT = 1 << 21
TEXT_WEIGHT = 256


class Sketcher:
    """Band hashes of sorted hash sets."""

    def __init__(self, bands: int = BANDS, band_bins: int = BAND_BINS, seed: int = 11):
        self.shape = bands, band_bins
        bins = bands * band_bins
        self.edges = np.array([-(-(i << 64) // bins) for i in range(bins)], np.uint64)
        random = np.random.default_rng(seed)
        self.lenders = np.stack([random.permutation(bins) for _ in range(bins)])
        self.salt = mixed(np.arange(bands, dtype=np.uint64) + np.uint64(1))

    def bands(self, hashes: np.ndarray) -> np.ndarray:
        first = np.searchsorted(hashes, self.edges)
        filled = np.diff(first, append=len(hashes)) > 0
        source = np.arange(len(filled))
        empty = np.flatnonzero(~filled)
        if len(empty):
            order = self.lenders[empty]
            source[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
        values = hashes[first[source]].reshape(self.shape)
        keys = self.salt
        for column in values.T:
            keys = mixed(keys + column)
        return keys.view(np.int64)


def connected(sizes: np.ndarray, flat: np.ndarray, percent: int, asks: np.ndarray, hub: int) -> np.ndarray:
    """Component number of each set, linking sets whose overlap is ``percent`` of their union or more.

    ``flat`` holds the sets one after another. Every set in ``asks`` that is not yet
    connected with ``hub`` is held against all others.
    """
    count = len(sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, codes, shared = np.unique(flat, return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(count), sizes)[np.argsort(codes, kind="stable")]
    posts = np.concatenate([[0], np.cumsum(shared)])
    labels = np.arange(count)
    commonness = np.add.reduceat(shared[codes], starts[:-1]) / sizes
    for x in [hub, *np.argsort(-commonness, kind="stable")]:
        if x != hub and (labels[x] == labels[hub] or not asks[x]):
            continue
        own = codes[starts[x]:starts[x + 1]]
        own = own[shared[own] > 1]
        if not len(own):
            continue
        overlap = np.bincount(np.concatenate([owners[posts[c]:posts[c + 1]] for c in own]), minlength=count)
        linked = 100 * overlap >= percent * (sizes + sizes[x] - overlap)
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sketcher = WordHashes(), Sketcher()
        for batch in batches:
            counts, sets, bands = [], [], []
            for text in utf8(batch.column("text")):
                own = shingles(text, width, hashes)
                counts.append(len(own))
                sets.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bands.append(sketcher.bands(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set", "bands"])

    return map_batches(documents, sketched, "id long, n_shingles long, set binary, bands array<long>")


def _compared(documents: DataFrame, places: DataFrame, width: int, percent: int) -> DataFrame:
    """Links found within each group of ``places(id, star, hub, asks)``.

    Returns (star, id, other, settled): ``other`` is a member of the same component,
    and ``settled`` says whether it is the hub's.
    """
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for row in range(0, batch.num_rows, 64):  # a text's set is repeated for each of its stars
                part = batch.slice(row, 64)
                sets = [shingles(t, width, hashes).view(np.int64) for t in utf8(part.column("text"))]
                stars = part.column("stars")
                flat = stars.flatten()
                times = np.array([len(s) for s in stars])
                index = np.repeat(np.arange(len(sets)), times)
                yield pa.RecordBatch.from_arrays(
                    [flat.field("star"), flat.field("hub"), flat.field("asks"),
                     part.column("id").take(pa.array(index)), pa.array([sets[i] for i in index], pa.list_(pa.int64()))],
                    ["star", "hub", "asks", "id", "hashes"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for star, slices in grouped(batches, "star"):
            parts = list(slices)
            ids = np.concatenate([p.column("id").to_numpy() for p in parts])
            asks = np.concatenate([p.column("asks").to_numpy(zero_copy_only=False) for p in parts])
            flat = np.concatenate([p.column("hashes").flatten().to_numpy() for p in parts])
            sizes = np.concatenate([np.diff(p.column("hashes").offsets.to_numpy()) for p in parts])
            hub = int(np.argmax(ids == parts[0].column("hub")[0].as_py()))
            labels = connected(sizes, flat, percent, asks, hub)
            others = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(others, labels, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([star] * len(ids), pa.string()), pa.array(ids), pa.array(others[labels]),
                 pa.array(labels == labels[hub])], ["star", "id", "other", "settled"])

    stars = places.groupBy("id").agg(F.collect_list(F.struct("star", "hub", "asks")).alias("stars"))
    # hashing the few stars leaves the many long texts unsorted
    sets = map_batches(documents.join(stars.hint("shuffle_hash"), "id"), with_sets,
                       "star string, hub long, asks boolean, id long, hashes array<long>")
    return map_batches(sets.repartition("star").sortWithinPartitions("star"), links,
                       "star string, id long, other long, settled boolean")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80, part_weight: int = PART_WEIGHT) -> DataFrame:
    """Groups of texts whose sets of ``width``-word runs overlap by ``percent`` of their union or more.

    One row per document: (id, n_shingles, component_id, kept), where component_id
    is the smallest id reachable over such links and ``kept`` marks that document.
    A text with fewer words is one run. Null, empty and blank texts have no runs and
    are linked with nothing. Rows that repeat an id count as one document with
    several texts. A row with a null id joins no group and is kept.

    With 32 bands of 4 bins, two texts at the limit of 80 % share no bucket with a
    chance of about 5 in 100 million.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(_sketches(rows, width), "sketches")
    nodes = (sketches.where("n_shingles > 0 and id is not null").groupBy("set")
             .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n")))
    nodes = written(nodes, "sets")

    members = nodes.select(F.explode("bands").alias("bucket"), "id", "n")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(members.join(buckets, "bucket"), "buckets")
    standing = shared.groupBy("id").agg(F.sum("members").alias("standing"))
    hubs = (shared.join(standing, "id").groupBy("bucket")
            .agg(F.max(F.struct("standing", (-F.col("id")).alias("id"))).alias("hub"))
            .select("bucket", (-F.col("hub.id")).alias("hub")))
    rays = shared.join(hubs, "bucket").where("id != hub").select("hub", "id", "n").distinct()
    rays = written(rays, "rays")

    weight = F.sum(F.col("n") + TEXT_WEIGHT)
    parts = rays.groupBy("hub").agg(F.ceil(weight / part_weight).alias("parts"))
    placed = rays.join(parts, "hub").select("id", "hub", "parts", (spread("id") % F.col("parts")).alias("part"))
    placed = placed.union(parts.select(F.col("hub").alias("id"), "hub", "parts",
                                       F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    placed = placed.withColumn("star", F.concat_ws(":", "hub", "part"))
    texts = rows.where("id is not null and text is not null")
    links = written(_compared(texts, placed.withColumn("asks", F.lit(True)), width, percent), "compared")

    large = placed.where("parts > 1")
    loose = written(links.where("not settled").select("star", "id").distinct()
                    .join(large, ["star", "id"]).join(nodes.select("id", "n"), "id"), "loose")
    found = links
    if not loose.isEmpty():
        sides = loose.groupBy("hub").agg(F.ceil(weight / part_weight).alias("sides"))
        others = (large.join(sides, "hub").withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
                  .select("id", "hub", "part", "side", (F.col("id") == F.col("hub")).alias("asks")))
        asking = (loose.join(sides, "hub").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .where("to != part")
                  .select("id", "hub", F.col("to").alias("part"), (spread("id") % F.col("sides")).alias("side"),
                          F.lit(True).alias("asks")))
        across = others.union(asking).withColumn("star", F.concat_ws(":", "hub", "part", "side"))
        found = found.union(_compared(texts, across, width, percent))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id"))
    return (sketches.join(nodes.select("set", F.col("id").alias("node")), "set", "left")
            .join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
