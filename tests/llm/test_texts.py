"""Operators on texts against plain Python versions. All texts are made up for the tests."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from glimmer.llm import graph, line_dedup, near_duplicates, perplexity, token_counts, toxicity, trie_bpe, word_pairs
from glimmer.llm.words import hashed_words

SPACE = " \t\n\v\f\r"
ODD_TEXTS = [None, "", " \n\t ", "one", "One two three", "<|endoftext|>a b<|endoftext|>", "é" * 40, "a" * 3000,
             "x\r\ny  z\n\n", "İstanbul ǅ ﬁ", "日本語 テキスト", "same text here", "same text here"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def edited_copies(seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for size in (40, 120):
        base = rng.choices(words, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(30)] + ["A b c", "a B\tc", "a b"]


def groups_by_all_pairs(texts, width, percent):
    sets = []
    for text in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").strip(SPACE)
        words = re.split(f"[{SPACE}]+", words) if words else []
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("part_weight", [near_duplicates.PART_WEIGHT, 1500])
def test_near_duplicates_equal_all_pairs(spark, part_weight):
    texts = edited_copies() + ODD_TEXTS
    found = near_duplicates.near_duplicates(documents(spark, texts), width=4, part_weight=part_weight).collect()
    groups, sizes = groups_by_all_pairs(texts, 4, 80)
    assert {r.id: (r.component_id, r.n_shingles, r.kept) for r in found} == {
        i: (g, n, g == i) for i, (g, n) in enumerate(zip(groups, sizes))}


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates.near_duplicates(documents(spark, []).limit(0)).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).collect()
    assert Counter((r.id, r.component_id, r.kept) for r in found) == {(None, None, True): 1, (4, 4, True): 2}


def test_near_duplicates_go_by_row_where_ids_repeat(spark):
    copied, unique = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(1, copied), (2, copied), (2, unique), (3, "same text"), (3, "same text"), (None, "same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted([copied, unique, "same text"])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}


def test_token_counts_equal_the_tokenizer(spark, tokenizers, monkeypatch):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    texts = edited_copies() + ODD_TEXTS
    monkeypatch.setattr(token_counts, "FREQUENT", 20)  # so that most words take the join
    found = token_counts.token_counts(documents(spark, texts), path, limit=50).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.id] or ""
        count = len(reference.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 50)


def test_white_space_tokens_are_refused(tokenizers):
    with pytest.raises(ValueError):
        token_counts.load_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.json"))


def test_trie_encoding_equals_the_tokenizer(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    reference, coder = Tokenizer.from_file(path), trie_bpe.TrieEncoder(path, remembered=500)
    rng = random.Random(2)
    parts = ["a", "aaaa", "the ", " ", "  ", "\n", "\t", "é", "ñ", "日本", "'s", "1", "234", "!!", "<|endoftext|>", "ing",
             "tion", "Th", "🙂", "\r\n", "----", "\x00", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + ODD_TEXTS
    for text, ids in zip(texts, coder.encode_batch(texts)):
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert coder.decode(ids) == (text or "")


def test_encoded_documents_keep_every_row(spark, tokenizers):
    rows = trie_bpe.encode_documents(documents(spark, ODD_TEXTS), os.path.join(tokenizers, "byte_bpe_50k.json")).collect()
    assert {r.id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_common_lines_stay_in_the_last_document_only(spark):
    shared, short = "A line that many documents share", "short line"
    texts = [f"{shared}\nfirst\n{short}", f"own\n  {shared.upper()}\t", None, f"{shared}\n{shared}\nend", short, short,
             "two documents hold this line\nx", "two documents hold this line", "", "é" * 19 + "\n", "é" * 19, "é" * 19,
             "ü" * 20, "ü" * 20 + "\nlast", "ü" * 20]
    found = {r.doc_id: r for r in line_dedup.drop_common_lines(documents(spark, texts)).collect()}
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found[3].n_dropped == 0 and found[0].text == f"first\n{short}"


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64))
    index = line_dedup.MinimalPerfectHash.of(keys)
    assert np.array_equal(np.sort(index.numbers(keys)), np.arange(len(keys)))


def test_quality_figures_and_bands(spark):
    rng = random.Random(4)
    letters = ["an", "er", "the", "in", "on", "st", "re"]

    def prose(n):
        return " ".join("".join(rng.choices(letters, k=rng.randrange(1, 4))) for _ in range(n))

    noise = " ".join("".join(rng.choices("bcdfghjkqvwxz0123456789", k=12)) for _ in range(120))
    repeated = "one two three " * 40 + "#$ a\n\na\na\n b"
    texts = [prose(200) for _ in range(60)] + [noise, repeated, None, "", "x y"]
    found = {r.id: r for r in perplexity.quality(documents(spark, texts).selectExpr("*", "cast(null as string) lang")).collect()}
    assert all(found[i].kept for i in range(60))
    assert not found[60].kept and not found[60].base_failed
    row = found[61]
    words = repeated.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
        len(words), sum(map(len, words)), 2, 1, len(covered), True)
    assert [found[i].n_words for i in (62, 63, 64)] == [0, 0, 2] and not any(found[i].kept for i in (62, 63, 64))


def test_shuffled_words_are_rejected(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randrange(2, 8))) for _ in range(300)]
    following = {w: rng.choices(vocabulary, k=4) for w in vocabulary}

    def prose(n):
        words = [rng.choice(vocabulary)]
        while len(words) < n:
            words.append(rng.choice(following[words[-1]]))
        return words

    texts = [prose(200) for _ in range(120)]
    shuffled = [rng.sample(t, len(t)) for t in texts[:10]]
    rows = documents(spark, [" ".join(t) for t in texts + shuffled]).selectExpr("*", "'en' lang")
    found = {r.id: r for r in perplexity.quality(rows).collect()}
    assert all(found[i].kept for i in range(120))
    assert not any(found[i].kept or found[i].base_failed for i in range(120, 130))


def test_word_pairs_take_few_bytes_and_lose_no_count(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(vocabulary, k=1000)) for _ in range(200)]
    rows = word_pairs.count_pairs(documents(spark, texts).coalesce(1), 3).toArrow()
    keys, times = word_pairs.unpacked_counts(iter(rows.to_batches()))
    counts = Counter((word_pairs.half(t.encode()), *pair) for t in texts for pair in zip([None, *t.split()], t.split()))
    assert sorted(times) == sorted(counts.values())
    assert sum(len(x) for c in ("keys", "times") for x in rows[c].to_pylist()) < 6 * len(counts)
    assert np.array_equal(word_pairs.pair_keys(*word_pairs.paired_words(keys >> 1, 3), 3), keys >> 1)


@pytest.mark.parametrize("shard_words", [word_pairs.SHARD_WORDS, 500])
def test_word_probabilities_equal_plain_counts(spark, monkeypatch, shard_words):
    monkeypatch.setattr(word_pairs, "SHARD_WORDS", shard_words)
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)) + [f"only{i}"]) for i in range(80)] + ["", "w1"]
    tokens, halves = [t.split() for t in texts], [word_pairs.half(t.encode()) for t in texts]
    hashes, sizes = hashed_words([t.encode() for t in texts])
    assert sizes.tolist() == [len(t) for t in tokens]
    model = word_pairs.WordPairs(documents(spark, texts), int(sizes.sum()))
    found = model.log_probabilities((hashes >> np.uint64(33)).astype(np.int64), sizes, np.array(halves), np.full(len(hashes), -9.0))

    pairs = [Counter(p for t, h in zip(tokens, halves) if h == side for p in zip([None, *t], t)) for side in (0, 1)]
    both = set.intersection(*({w for pair in own for w in pair} for own in pairs))
    expected = []
    for own, side in zip(tokens, halves):
        other = pairs[1 - side]
        for before, word in zip([None, *own], own):
            share = max(sum(w == word for _, w in other) - 0.75, 0) / len(other) if word in both else 0
            result = share + 0.75 * len({w for _, w in other}) / len(other) * np.exp(-9)
            after = [n for (b, _), n in other.items() if b == before and b in both]
            if after:
                result = (max(other[before, word] - 0.75, 0) + 0.75 * len(after) * result) / sum(after)
            expected.append(np.log(result))
    assert found == pytest.approx(expected)


def test_a_third_of_noise_does_not_widen_the_bands(spark):
    rng = random.Random(9)
    # figures made up for the test: one source of noise with a third of the rows, and a small language of noise only
    rows = [(f"s{i % 6}", "en", rng.gauss(1.6, 0.02), True) for i in range(600)]
    rows += [("hot", "en", rng.gauss(2.2, 0.02), False) for _ in range(330)]
    rows += [(f"s{i % 6}", language, rng.gauss(2.2, 0.02), False) for language in ("xx", None) for i in range(40)]
    figures = spark.createDataFrame([(s, lang, x, x, good) for s, lang, x, good in rows],
                                    "source string, language string, log_perplexity double, log_spelling double, good boolean")
    bands, others = perplexity.language_bands(figures, 5.5, 0.01, 50, 3)
    ends = {r.of: (r.low[1], r.high[1]) for r in bands.collect()}
    rest = others.first()
    assert set(ends) == {"en"}
    for _, language, x, good in rows:
        low, high = ends.get(language, (rest.others_low[1], rest.others_high[1]))
        assert (low <= x <= high) == good


def test_probabilities_of_each_context_sum_to_one():
    codes, _ = perplexity.packed_runs(["the", "then", "other", "anthem", "hat", "the", "", "été"])
    codes, counts = np.unique(codes, return_counts=True)
    model = perplexity.KneserNey(codes, counts)
    for context in np.unique(codes >> 6)[::3]:
        assert np.exp(model.log_probabilities((context << 6) + np.arange(64))).sum() == pytest.approx(1)


def test_toxicity_finds_held_out_documents():
    rng = random.Random(6)
    plain, insults = [f"word{i}" for i in range(150)], [f"grobble{c}" for c in "abcdef"]
    texts, labels = [], []
    for i in range(500):
        words = rng.choices(plain, k=rng.randrange(5, 150))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults)
        texts.append(" ".join(words).encode())
        labels.append(int(i % 3 == 0))
    network = toxicity.fit(texts[:350], np.array(labels[:350]))
    scores = toxicity.score_texts(toxicity.WordGates(network), texts[350:] + [None, b"", b"a grobbleg"])
    assert np.mean((scores[:150] >= 0.5) == np.array(labels[350:])) > 0.95
    assert ((0 <= scores) & (scores <= 1)).all() and scores[150] == scores[151] == 0


def test_toxicity_gradients_match_differences():
    network = toxicity.Network({}, np.zeros((1, toxicity.WIDTH), np.float32), np.zeros((4, toxicity.WIDTH), np.float32))
    rng = np.random.default_rng(0)
    gates = rng.normal(size=(2, 6, 3 * toxicity.HIDDEN))
    windows = np.array([[1, 2, 3, 4], [5, 1, 0, 0]])
    slope = np.array([1.0, -0.5])
    slopes = network.backward(network.forward(gates, windows, keep=True)[1], slope, 6)
    for name in ("attention", "out", "states"):
        value = network.p[name]
        place = tuple(0 for _ in value.shape)
        kept, results = value[place], []
        for change in (1e-2, -1e-2):
            value[place] = kept + change
            results.append(slope @ network.forward(gates, windows)[0])
        value[place] = kept
        assert slopes[name][place] == pytest.approx((results[0] - results[1]) / 2e-2, abs=2e-3)


def test_unlabelled_corpus_scores_zero(spark):
    rows = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(rows, toxicity.train(rows, labels)).collect()} == {0.0}


def test_long_words_take_little_memory(tokenizers):
    coder = trie_bpe.TrieEncoder(os.path.join(tokenizers, "byte_bpe_50k.json"))
    word = "abcdefghij" * 20_000
    tracemalloc.start()
    ids = coder.encode_batch([word])[0]
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert coder.decode(ids) == word


def test_common_lines_with_half_a_hash_in_common(spark, monkeypatch):
    """Lines are made to share the half of their hash that the index uses."""
    own = line_dedup._line_hashes

    def colliding(text, least_length):
        lines, numbers, hashes = own(text, least_length)
        hashes = hashes.copy()
        hashes[:, 0] = 7
        return lines, numbers, hashes

    lines = [f"this line is number {i} of many" for i in range(5)]
    keys = np.concatenate([colliding(line.encode(), 20)[2] for line in lines])
    with pytest.raises(ValueError):
        line_dedup.MinimalPerfectHash.of(keys[:, 0])
    common = spark.createDataFrame([(7, int(f), 3, i) for i, f in enumerate(keys[:, 1].view(np.int64))],
                                   "line long, fingerprint long, documents long, last long")
    folder = line_dedup.fresh_folder(spark, "tests")
    line_dedup._write_shards(common, 1, folder)
    shard = line_dedup.Shard(line_dedup.read_file(f"{folder}/0.npz"))
    assert shard.dropped(keys, np.array([0, 1, 9, 3, 9])).tolist() == [False, False, True, False, True]


def test_pipeline_keeps_rows_and_columns(spark, tables):
    """Every stage with columns that have the names it works with, repeated ids and null texts."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60).withColumns(
        {name: F.lit(5) for name in ("id", "score", "row", "copy", "n_lines", "n_dropped")})
    docs = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert kept.where("id = 5 and score = 5 and row = 5 and copy = 5 and n_lines = 5 and n_dropped = 5").count() \
            == kept.count() > 0, name
    assert corpus_pipeline.encode(spark, docs, tables).count() == 65
