"""Toxicity by a bidirectional gated recurrent network over overlapping windows.

A word enters the network as its own vector, if training knew it, and as the mean
vector of its letter runs, so that unseen forms of a known word are recognised. Two
gated recurrent chains read a window of words from either side, attention pools
their states, and one number comes out. A text is as toxic as its worst window.

Training follows from that: only whole documents are labelled, so each round scores
all their windows and learns from each document's worst ones. One component of
every vector starts from how unevenly the word or letter run occurs in toxic
documents, which tells the first round where to look.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, spread, utf8

WINDOW, STEP = 24, 12
WIDTH, HIDDEN = 8, 8
LETTER_RUN, LETTER_ROWS = 4, 1 << 16
ROUNDS = 8


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def letter_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each word's letter runs in the letter table, and where each word's begin."""
    text = np.frombuffer(b"".join(b"   " + w + b" " for w in words), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(3 * np.arange(1, len(words) + 1), sizes)
    packed = text[at] | text[at - 1] << 8 | text[at - 2] << 16 | text[at - 3] << 24
    return ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64) % LETTER_ROWS, starts


def split(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


class Network:
    """The network's parameters and its passes; the two directions are stacked along the first axis."""

    def __init__(self, vocabulary: dict[bytes, int], words: np.ndarray, letters: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (random.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else 8)).astype(np.float32)

        self.vocabulary = vocabulary
        self.p = {"words": words, "letters": letters, "inputs": normal(2, 2 * WIDTH, 3 * HIDDEN),
                  "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "states": normal(2, HIDDEN, 3 * HIDDEN),
                  "attention": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "offset": np.zeros(1, np.float32)}

    def word_inputs(self, words: list[bytes]) -> np.ndarray:
        """Each word's vector: (words, 2 * WIDTH)."""
        rows, starts = letter_runs(words)
        own = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        counts = np.diff(starts, append=len(rows))[:, None]
        return np.hstack([self.p["words"][own], np.add.reduceat(self.p["letters"][rows], starts) / counts])

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What the words add to the gates of both directions: (2, words, 3 * HIDDEN)."""
        return (inputs @ self.p["inputs"] + self.p["bias"]).astype(np.float32)

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """A number for each window of word numbers; number 0 fills up short windows."""
        both = np.stack([windows, windows[:, ::-1]])
        size = windows.shape[1]
        state = np.zeros((2, len(windows), HIDDEN), np.float32)
        states, steps = np.empty((2, size, len(windows), HIDDEN), np.float32), []
        for t in range(size):
            given = np.stack([gates[0][both[0, :, t]], gates[1][both[1, :, t]]])
            own = state @ self.p["states"]
            doors = 0.5 + 0.5 * np.tanh(0.5 * (given[..., :2 * HIDDEN] + own[..., :2 * HIDDEN]))
            update, reset = doors[..., :HIDDEN], doors[..., HIDDEN:]
            fresh = np.tanh(given[..., 2 * HIDDEN:] + reset * own[..., 2 * HIDDEN:])
            if keep:
                steps.append((state, update, reset, fresh, own[..., 2 * HIDDEN:]))
            state = fresh + update * (state - fresh)
            states[0, t], states[1, size - 1 - t] = state[0], state[1]
        joined = np.concatenate([states[0], states[1]], axis=-1)
        weight = joined @ self.p["attention"] + np.where(windows.T == 0, np.float32(-1e4), np.float32(0))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, joined)
        return pooled @ self.p["out"] + self.p["offset"], [both, steps, joined, weight, pooled]

    def backward(self, kept: list, slope: np.ndarray, count: int) -> dict[str, np.ndarray]:
        """Gradients of all parameters but the tables, and of the gates as ``gates``."""
        both, steps, joined, weight, pooled = kept
        g = {name: np.zeros_like(self.p[name]) for name in ("inputs", "bias", "states")}
        g["out"], g["offset"] = slope @ pooled, slope.sum(keepdims=True)
        to_pooled = slope[:, None] * self.p["out"]
        to_weight = weight * np.einsum("tbh,bh->tb", joined - pooled, to_pooled)
        g["attention"] = np.einsum("tb,tbh->h", to_weight, joined)
        to_joined = weight[..., None] * to_pooled + to_weight[..., None] * self.p["attention"]
        to_gates = np.zeros((2, count, 3 * HIDDEN), np.float32)
        flow = np.zeros_like(steps[0][0])
        size = len(steps)
        for t in range(size - 1, -1, -1):
            before, update, reset, fresh, own = steps[t]
            flow = flow + np.stack([to_joined[t, :, :HIDDEN], to_joined[size - 1 - t, :, HIDDEN:]])
            to_fresh = flow * (1 - update) * (1 - fresh**2)
            to_update = flow * (before - fresh) * update * (1 - update)
            to_reset = to_fresh * own * reset * (1 - reset)
            to_own = np.concatenate([to_update, to_reset, to_fresh * reset], axis=-1)
            given = np.concatenate([to_update, to_reset, to_fresh], axis=-1)
            for way in (0, 1):
                np.add.at(to_gates[way], both[way, :, t], given[way])
            g["states"] += before.transpose(0, 2, 1) @ to_own
            flow = flow * update + to_own @ self.p["states"].transpose(0, 2, 1)
        g["gates"] = to_gates
        return g


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word numbers; the last one is filled up with 0."""
    count = max(1, -(-(len(numbers) - (WINDOW - STEP)) // STEP))
    padded = np.zeros((count - 1) * STEP + WINDOW, np.int32)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _unevenness(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far occurrences in toxic documents exceed their expectation, in deviations, from -1 to 1 for 10."""
    expected = (toxic + clean) * share
    return np.clip((toxic - expected) / np.sqrt(expected * (1 - share) + 1) / 10, -1, 1)


def _table(random: np.random.Generator, first: np.ndarray) -> np.ndarray:
    table = random.normal(scale=0.05, size=(len(first), WIDTH)).astype(np.float32)
    table[:, 0] = 3 * first
    return table


def fit(texts: list[bytes | None], toxic: np.ndarray, seed: int = 3) -> Network:
    """Trains the network on labelled texts."""
    random = np.random.default_rng(seed)
    words: dict[bytes, int] = {}
    numbers = [np.array([words.setdefault(w, len(words) + 1) for w in split(t)], np.int32) for t in texts]
    listed = [b"", *words]
    share = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3))

    pieces = [listed[i:i + 20_000] for i in range(0, len(listed), 20_000)]
    rows = np.concatenate([letter_runs(piece)[0].astype(np.int32) for piece in pieces])
    lengths = np.fromiter(map(len, listed), np.int64, len(listed)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    found, run_found = np.zeros((2, len(listed))), np.zeros((2, LETTER_ROWS))
    for own, label in zip(numbers, toxic):
        own = np.unique(own)
        found[int(label), own] += 1
        if len(own):
            run_found[int(label), np.unique(np.concatenate([rows[starts[w]:ends[w]] for w in own]))] += 1
    common = np.flatnonzero(found.sum(axis=0) >= 3)
    vocabulary = {listed[w]: i + 1 for i, w in enumerate(common)}
    network = Network(vocabulary, _table(random, np.append(0, _unevenness(found[1], found[0], share)[common])),
                      _table(random, _unevenness(run_found[1], run_found[0], share)), seed)

    windows = [windows_of(own) for own in numbers]
    owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    every = np.concatenate(windows)
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in network.p.items()}
    own_rows = np.fromiter((vocabulary.get(w, 0) for w in listed), np.int64, len(listed))
    step = 0
    for turn in range(ROUNDS + 1):
        gates = np.concatenate([network.gates(network.word_inputs(piece)) for piece in pieces], axis=1)
        scores = np.concatenate([network.forward(gates, every[i:i + 2048])[0] for i in range(0, len(every), 2048)])
        del gates
        order = np.lexsort((-scores, owner))
        first = np.searchsorted(owner[order], np.arange(len(windows)))
        worst = scores[order[first]]
        if turn == ROUNDS:
            break
        # toxic documents teach by their worst window, clean ones by their three worst
        second = order[np.minimum(first + 1, len(order) - 1)], order[np.minimum(first + 2, len(order) - 1)]
        chosen = np.concatenate([order[first], *(s[(owner[s] == np.arange(len(windows))) & (toxic == 0)] for s in second)])
        random.shuffle(chosen)
        for start in range(0, len(chosen), 256):
            part = chosen[start:start + 256]
            used, local = np.unique(every[part], return_inverse=True)
            if used[0] != 0:
                used, local = np.append(0, used), local + 1
            inputs = network.word_inputs([listed[w] for w in used])
            result, kept = network.forward(network.gates(inputs), local.reshape(len(part), WINDOW), keep=True)
            label = toxic[owner[part]]
            slope = ((1 / (1 + np.exp(-result)) - label) * np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
                     / len(part)).astype(np.float32)
            g = network.backward(kept, slope, len(used))
            to_gates = g.pop("gates")
            g["inputs"], g["bias"] = inputs.T @ to_gates, to_gates.sum(axis=1, keepdims=True)
            to_inputs = (to_gates @ network.p["inputs"].transpose(0, 2, 1)).sum(axis=0)
            g["words"] = np.zeros_like(network.p["words"])
            np.add.at(g["words"], own_rows[used], to_inputs[:, :WIDTH])
            g["letters"] = np.zeros_like(network.p["letters"])
            own, at = letter_runs([listed[w] for w in used])
            np.add.at(g["letters"], own, np.repeat(to_inputs[:, WIDTH:] / lengths[used][:, None], lengths[used], axis=0))
            step += 1
            for name, slope_ in g.items():
                mean, square = moments[name]
                mean += 0.1 * (slope_ - mean)
                square += 0.01 * (slope_**2 - square)
                network.p[name] -= (0.01 * (mean / (1 - 0.9**step))
                                    / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    # the middle of the best gap between clean and toxic documents becomes one half
    order = np.argsort(worst)
    errors = np.cumsum(np.append(0, toxic[order])) + np.append(np.cumsum((1 - toxic[order])[::-1])[::-1], 0)
    cuts = np.flatnonzero(errors == errors.min())
    ranked = np.concatenate([worst[order[:1]] - 2, worst[order], worst[order[-1:]] + 2])
    cut = cuts[np.argmax(ranked[cuts + 1] - ranked[cuts])]
    network.p["offset"] -= (ranked[cut] + ranked[cut + 1]) / 2
    return network


def train(documents: DataFrame, labels: DataFrame, sample: int = 1500, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> Network | None:
    """Fits the network to labelled documents that are not held out.

    At most ``sample`` toxic and ``sample`` clean documents take part, chosen by a hash
    of their ids. Null labels and ids are left out. Returns None without both kinds.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic"))
             .where("id is not null and toxic in (0, 1)").where(~held_out("id"))
             .groupBy("id").agg(F.max("toxic").alias("toxic")))
    chosen = [known.where(F.col("toxic") == kind).orderBy(spread("id"), "id").limit(sample) for kind in (0, 1)]
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", "toxic").toPandas()
            .drop_duplicates("id").sort_values("id"))
    if rows["toxic"].nunique() < 2:
        return None
    return fit([t.encode() if isinstance(t, str) else None for t in rows["text"]], rows["toxic"].to_numpy())


class WordGates(dict):
    """Row numbers of words in a table of their gate inputs, kept for a fixed number of words."""

    def __init__(self, network: Network, limit: int = 80_000):
        super().__init__()
        self.network, self.limit = network, limit
        self.table = np.empty((2, 0, 3 * HIDDEN), np.float32)
        self.learn([b""])

    def learn(self, words: list[bytes]) -> None:
        if len(self) + len(words) > self.table.shape[1]:
            size = max(len(self) + len(words), min(2 * (len(self) + len(words)), self.limit))
            grown = np.empty((2, size, 3 * HIDDEN), np.float32)
            grown[:, :len(self)] = self.table[:, :len(self)]
            self.table = grown
        self.table[:, len(self):len(self) + len(words)] = self.network.gates(self.network.word_inputs(words))
        self.update(zip(words, range(len(self), len(self) + len(words))))

    def numbers(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        new = {w for t in texts for w in t} - self.keys()
        if len(self) + len(new) > self.limit and len(self) > 1:
            self.clear()
            self.learn([b""])
            new = {w for t in texts for w in t}
        if new:
            self.learn(sorted(new))
        return [np.fromiter(map(self.__getitem__, t), np.int64, len(t)) for t in texts]


def score_texts(words: WordGates, texts: list[bytes | None]) -> np.ndarray:
    """The worst window's score of each text, from 0 to 1; 0 without words."""
    windows = [windows_of(own) for own in words.numbers([split(t) for t in texts])]
    every, worst = np.concatenate(windows), []
    for start in range(0, len(every), 4096):
        worst.append(words.network.forward(words.table, every[start:start + 4096])[0])
    firsts = np.cumsum([0, *(len(w) for w in windows[:-1])])
    scores = 1 / (1 + np.exp(-np.maximum.reduceat(np.concatenate(worst), firsts).astype(np.float64)))
    return np.where(every[firsts, 0] == 0, 0.0, scores)


def score(documents: DataFrame, network: Network | None, text_column: str = "text",
          score_column: str = "score") -> DataFrame:
    """Every input column and ``score_column``, from 0 to 1, by the whole text of each row.

    Null and empty texts score 0. Without a network, which means that nothing was
    labelled toxic, every score is 0. ``score_column`` must not exist yet.
    """
    if score_column in documents.columns:
        raise ValueError(f"there is a column {score_column} already")
    if network is None:
        return documents.withColumn(score_column, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordGates(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = pa.array(score_texts(words, utf8(part.column(text_column))))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score_column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_batches(documents, scored, f"{fields}, `{score_column}` double")
