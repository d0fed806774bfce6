"""Vectors, mixes, archives and chats against plain versions. All rows are made up for the tests."""

import io
import re

import numpy as np
import pytest

from glimmer.llm import chat, mixing, nearest, warc


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def exact_neighbours(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v
              and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(usable))
    data = np.stack([usable[i] for i in ids])
    return {int(i): sorted(((-float(s), int(j)) for j, s in zip(ids, data @ usable[i]) if j != i))[:k]
            for i in ids if i % 5 == 0}


@pytest.mark.parametrize("stretch", [16384, 40])
def test_neighbours_of_clustered_and_repeated_vectors(spark, stretch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + 0.2 * rng.normal(size=8)).tolist()) for i in range(600)]
    rows += [(i, [1.0] * 8) for i in range(600, 800)]
    rows += [(800, None), (805, [0.0] * 8), (810, [float("nan")] + [1.0] * 7), (815, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<float>").repartition(4)
    found = nearest.nearest_neighbours(table, table.where("id % 5 = 0"), 10, stretch=stretch).collect()
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected = exact_neighbours(rows, 10)
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append((row.id, row.score))
    assert set(got) == set(expected) and all(len(v) == 10 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for _, i in expected[q]}) / 10 for q in expected]
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in got[700]] == [i for _, i in expected[700]]  # ties go to smaller ids


def test_fewer_neighbours_than_wanted(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], "id long, vector array<double>")
    found = nearest.nearest_neighbours(table, table.where("id = 1"), 5).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in found] == [(1, 2, 0.5), (2, 3, -1.0)]
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0), 5).collect() == []


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(10, [9.0]), (11, [9.0, 9.0, 9.0]), (12, [9.0] * 3)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest.nearest_neighbours(table, table.where("id in (1, 10, 11)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id, r.score) for r in found] == [(1, 5, 6.0), (1, 4, 5.0), (1, 3, 4.0)]


def test_targets_stop_at_three_copies(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, None: 300, "d": 0}
    found = {r.source: r.target for r in
             mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    order = ["a", "b", "c", "d", None]
    weights, target = dict(zip(order, (1, 2, 3, 1, 2))), dict.fromkeys(order, 0.0)
    open_sources, left = set(order), float(sum(sizes.values()))
    while True:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        for s in over:
            target[s] = 3.0 * sizes[s]
        open_sources, left = open_sources - over, left - sum(target[s] for s in over)
        if not over:
            break
    target |= {s: weights[s] * level for s in open_sources}
    assert found == {s: pytest.approx(t) for s, t in target.items()}


def test_mix_meets_targets_and_repeats(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "s%d" % (i % 3 if i % 2 else 0), "w " * int(rng.integers(0, 60))) for i in range(6000)]
    rows += [(i, None, None) for i in range(6000, 6010)] + [(1, "s1", "a b")] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(table.repartition(5)).toPandas()
    assert len(found) == len(rows)
    assert (found["copies"] <= 3).all() and (found.loc[found["size"] == 0, "copies"] == 0).all()
    taken = found.assign(taken=found["copies"] * found["size"]).groupby("target")["taken"].sum()
    assert all(abs(words - target) <= 60 for target, words in taken.items())
    again = mixing.mix(table.repartition(2)).toPandas()
    order = ["id", "size", "copies"]
    assert found[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()


PAGES = [(3, "http://a/\r\nX: 1", "p" * 200), (1, "http://b/", "p" * 200), (2, None, "p" * 200), (4, "u", "short"),
         (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "ü", "é\r\n\r\n" * 50_000), (1, "http://b/", "p" * 200)]


def test_archives_return_what_was_written(spark):
    files = warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3))
    found = warc.read_archives(files).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.page_id < 4) == [
        (1, "response", None), (1, "response", None), (2, "revisit", 1), (3, "revisit", 1)]
    payloads = {i: (h or "").encode() for i, _, h in PAGES}
    assert all(r.payload_bytes == len(payloads[r.page_id]) for r in found) and len(found) == len(PAGES)
    assert all(r.payload == payloads[r.page_id] for r in found if r.record_type == "response")


def test_damaged_archives_are_refused():
    whole = warc.record_bytes("urn:page:1", "u", b"x" * 1000) + warc.record_bytes("urn:page:2", "u", b"y")
    assert [r.payload for r in warc.read_records(io.BytesIO(whole))] == [b"x" * 1000, b"y"]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(whole[:-12])))


def test_chats_round_trip(spark):
    marks = r"\</turn> &lt; <turn>assistant<text> ok"
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", "é\n"),
             (1, 4, "assistant", "yes"), (1, 5, "user", "bye"), (2, 0, "user", None), (3, 0, "assistant", ""),
             (None, None, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    examples = chat.chat_examples(table)
    rows = examples.where("conv_id = 1").orderBy("example").collect()
    losses = [r.text[r.loss_start:r.loss_start + r.loss_length] for r in rows]
    assert [re.sub("&amp;", "&", re.sub("&lt;", "<", x)) for x in losses] == [marks, "yes", ""]
    assert all(r.text.startswith(p.text) for p, r in zip(rows, rows[1:]))
    read = examples.where("conv_id = 1 and example = 2").select(chat.read_turns(examples["text"]).alias("t")).first().t
    assert [(t.role, t.text) for t in read] == [(r, t) for c, _, r, t in turns if c == 1]
    counts = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(examples).collect()}
    assert counts == {1: (6, len(marks) + 3), 2: (1, 0), 3: (1, 0), None: (1, 0)}
