"""Prefix nodes against a plain trie. All chats are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from glimmer.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(chats):
    """Every prefix of every chat, with its figures computed one by one."""
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(str(c) for c in members[n] if len(chats[c]) == len(n)).encode())
                   .hexdigest()) for n in members)


def found_nodes(spark, chats, partitions=3):
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `key` string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    nodes = prefix_trie.prefix_nodes(turns.repartition(partitions), ids)
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.select(COLUMNS).collect())


def random_chats(seed, size):
    rng = random.Random(seed)
    return {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "é b"])) for _ in range(rng.randrange(5))]
            for c in rng.sample(range(-5, 10 * size), size)}


@pytest.mark.parametrize("shard", [1, 2, 7, prefix_trie.SHARD])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    chats = random_chats(shard, 150)
    assert found_nodes(spark, chats) == plain_nodes(chats)


def test_one_chat_that_most_repeat(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 16)
    chats = {c: [("user", "hi"), ("assistant", "yes"), ("user", "more")][:3 if c % 3 else 2] for c in range(200)}
    chats |= {1000 + c: [("user", "hi"), ("assistant", "yes"), ("user", "more"), ("assistant", str(c % 9))] for c in range(50)}
    chats[5000] = [("user", "x" * 10)] * 700
    assert found_nodes(spark, chats) == plain_nodes(chats)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (None, 0, "user", "left out")]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).count() == 0
