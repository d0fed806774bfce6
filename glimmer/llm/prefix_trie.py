"""The trie of turns that conversations start with.

Conversations are sorted by their turns, so those that share a prefix lie together,
and are dealt to shards of a few thousand. A shard keeps vertical bitmaps: for each
place and turn, the set of its conversations with that turn there. A node's set, cut
with those of the next place, gives its children; set sizes give the counts.

Only the nodes at a shard's edges, on the way to its first or last conversation, can
go on in a neighbour. Their figures are added up over shards, without what both sides
have counted: where two shards meet, the nodes that they share form one path, and each
node is corrected by the part of that path below it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glimmer.llm.tasks import grouped, map_batches, portions, written

#: Conversations in a shard, and bytes of their paths; bit sets are as long as the first.
SHARD, SHARD_BYTES = 2048, 1 << 21
KEY = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
        ("parent_key", pa.binary()), ("key", pa.binary()), ("shard", pa.int64()), ("text_bytes", pa.int64()),
        ("ends", pa.string())]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the 16-byte digests of each conversation's turns in order, and their texts' bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.md5(F.concat(F.md5(role), text)).alias("digest"), F.octet_length(text).alias("size")).alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.col("turns.size").alias("sizes")))


def shard_nodes(ids: list[int], paths: list[bytes], sizes: list[list[int]], shard: int) -> list[list]:
    """The nodes of one shard's conversations, by column of ``NODE``."""
    turns = [[path[i:i + KEY] for i in range(0, len(path), KEY)] for path in paths]
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for number, own in enumerate(turns):
        for place, turn in enumerate(own):
            postings[place, turn] |= 1 << number
        ending[len(own)] |= 1 << number
    edge = 1 | 1 << len(ids) - 1
    nodes: list[dict] = []
    waiting = [((1 << len(ids)) - 1, 0, None, b"")]
    while waiting:
        members, depth, parent, turn = waiting.pop()
        one = (members & -members).bit_length() - 1
        node = {"up": parent, "depth": depth, "n_convs": members.bit_count(), "n_children": 0, "conv_id": None,
                "text_bytes": sizes[one][depth - 1] if depth else 0, "key": None, "parent_key": None}
        if parent is not None and nodes[parent]["key"] is not None:
            node["parent_key"] = nodes[parent]["key"]
        if members & edge:
            node["key"] = hashlib.md5((node["parent_key"] or b"") + turn).digest()
        last, own = members & ending[depth], []
        members ^= last
        while last:
            own.append(ids[(last & -last).bit_length() - 1])
            last &= last - 1
        node["own"] = own
        while members:
            turn = turns[(members & -members).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            waiting.append((child, depth + 1, len(nodes), turn))
            members ^= child
            node["n_children"] += 1
        node["n_leaves"] = int(not node["n_children"])
        node["saved_tokens"] = (node["n_convs"] - 1) * node["text_bytes"]
        nodes.append(node)
    for node in reversed(nodes):  # children come after their parents
        node["conv_id"] = min(filter(lambda i: i is not None, [node["conv_id"], *node["own"][:1]]))
        if node["up"] is not None:
            above = nodes[node["up"]]
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
    for node in nodes:
        at_edge, ends = node["key"] is not None, ",".join(map(str, node["own"]))
        inner = node["up"] is not None and node["parent_key"] is None
        node["parent_conv_id"] = nodes[node["up"]]["conv_id"] if inner else None
        node["shard"], node["ends"] = (shard, ends) if at_edge else (None, None)
        node["ends_sha256"] = None if at_edge else hashlib.sha256(ends.encode()).hexdigest() if ends else NO_ENDS
    return [[node[name] for node in nodes] for name, _ in NODE]


def _ends_digests(edges: DataFrame) -> DataFrame:
    """(key, ends_sha256) of edge nodes where conversations end; a long list is hashed as it is read."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, slices in grouped(batches, "key"):
            digest, between = hashlib.sha256(), b""
            for part in slices:
                for ends in part.column("ends").to_pylist():
                    digest.update(between + ends.encode())
                    between = b","
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["key", "ends_sha256"])

    rows = edges.where("ends != ''").select("key", "shard", "ends").repartition("key")
    return map_batches(rows.sortWithinPartitions("key", "shard"), hashed, "key binary, ends_sha256 string")


def _merged_edges(edges: DataFrame) -> DataFrame:
    """Edge nodes with the figures of all their shards."""
    before = F.lag("n_children").over(Window.partitionBy("key").orderBy("shard"))  # in the shard before, if it is there
    meets, path = F.col("before").isNotNull(), Window.partitionBy("shard")
    below = path.orderBy(F.desc("depth"))
    none = F.lit(0)
    corrected = edges.withColumn("before", before).withColumns({
        # a shared node's text is saved once more than its shards count
        "saved_tokens": F.col("saved_tokens") + F.when(meets, F.sum(F.when(meets, F.col("text_bytes"))).over(below)).otherwise(none),
        # the path's last node looked like a leaf if the shard before ended with it
        "n_leaves": F.col("n_leaves") - F.when(meets, F.max(F.when(F.col("before") == 0, 1).otherwise(0)).over(path)).otherwise(none),
        # and each node but the last has the next one as a child on both sides
        "n_children": F.col("n_children") - F.when(
            meets & (F.col("depth") < F.max(F.when(meets, F.col("depth"))).over(path)), 1).otherwise(none)})
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = corrected.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                          F.first("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in sums))
    return (merged.join(_ends_digests(edges), "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of conversations, from the empty one (depth 0).

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more
    conversations (conv_id), which have no turns. Returns conv_id, the smallest that
    starts with the node's turns; depth; parent_conv_id, that of the node above;
    n_convs; n_children; n_leaves, the childless nodes at or below it; saved_tokens, the
    bytes of text that need no second processing if each node at or below it is
    processed once; ends_sha256, the digest of the comma-joined ids of conversations
    with just these turns.

    Turns go by number, null first, and those that repeat a number by their content. Null
    roles and texts are empty. Turns without a conversation id are left out, and without
    conversations there are no nodes. A conversation's digests, 36 bytes a turn, must fit a row.
    """
    rows = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD):
                for part in portions(batch.slice(start, SHARD), "path", SHARD_BYTES):
                    columns = shard_nodes(*(part.column(c).to_pylist() for c in ("conv_id", "path", "sizes")), shard)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, NODE)],
                                                     [name for name, _ in NODE])
                    shard += 1

    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    nodes = written(map_batches(rows.sortWithinPartitions("path", "conv_id"), searched,
                                ", ".join(f"{name} {types[kind]}" for name, kind in NODE)), "shard_nodes")
    merged = written(_merged_edges(nodes.where("key is not null")), "edge_nodes")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inside = nodes.where("key is null")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = (inside.where("parent_key is not null").drop("parent_conv_id").select("parent_key", *(c for c in result if c != "parent_conv_id"))
             .unionByName(merged.where("parent_key is not null").drop("key")).join(parents, "parent_key"))
    top = merged.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inside.where("parent_key is null").select(result).unionByName(below.select(result)).unionByName(top.select(result))
