"""Aligned tokens against a plain version on the libraries' own tokens. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from glimmer.llm import token_alignment
from glimmer.llm.trie_bpe import byte_letters

TEXTS = [None, "", " ", "one", " One two  three", "<|endoftext|>a b<s> </s>", "é" * 40, "a" * 3000, "x\r\ny  z\n\n", "▁ mark",
         "İstanbul ǅ ﬁ", "日本語 テキスト 🙂", "same text here", "same text here", "\0 zero", "don't I'll 123 4,567.89"]


def plain_links(tokenizers, texts):
    """Per text: both sides' ids, links and groups, by comparing the byte range of every token."""
    first = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    letters = byte_letters()
    result = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(second.id_to_piece, b)]
        if b"".join(a_bytes) != b" " + (text or "").encode() or b"".join(a_bytes) != b"".join(b_bytes):
            result.append(([], [], [], []))
            continue
        spans = []
        for own in (a_bytes, b_bytes):
            at = 0
            spans.append([(at, at := at + len(x)) for x in own])
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, own) if low < e <= high)
                           for ids, own in zip((a, b), spans)) for low, high in zip([0, *shared], shared)]
        result.append((a, b, links, groups))
    return result


def check(spark, tokenizers, texts):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                      "doc_id long, text string, `row` int, pairs string").repartition(3)
    aligned = token_alignment.align_documents(documents, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"),
                                              os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = {r.id: r for r in token_alignment.link_statistics(aligned).collect()}
    expected = plain_links(tokenizers, texts)
    counts = Counter(link for _, _, links, _ in expected for link in links)
    most = Counter()
    for (_, second), times in counts.items():
        most[second] = max(most[second], times)
    assert len(found) == len(texts)
    for i, (a, b, links, groups) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_odd_texts(spark, tokenizers):
    check(spark, tokenizers, TEXTS)
    check(spark, tokenizers, [])


def test_random_texts_with_few_frequent_pairs(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", 40)
    monkeypatch.setattr(token_alignment, "ALIGNED", 300)
    rng = random.Random(3)
    letters = ["a", "b", "th", "ing", "é", " ", " ", " ", "\n", "1", ".", "tion"]
    check(spark, tokenizers, ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(80)])
