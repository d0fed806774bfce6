"""Quality rules and perplexity bands from a modified Kneser-Ney model.

The model predicts each word from the one before it, with counts that grow with the
corpus (see ``word_pairs``). Words that are new or rare rest on their spelling: a
second model predicts the letters of a word from the three before them. Letters are
reduced to 64 symbols, which bounds that model at 2**24 runs, so it fits every task.

A document is rejected if its perplexity lies above its language's band, as for
shuffled words, or that of its spelling outside a band of its own: above it for noise
such as encoded data, below it for text that hardly varies. Well-known word pairs
alone reject nothing, since quoted and copied prose has them too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, portions, utf8, written
from glimmer.llm.word_pairs import WORD_BITS, WordPairs, half, summed
from glimmer.llm.words import hashed_words, mixed, runs

ORDER = 4
#: Bytes of text that are measured together.
MEASURED = 1 << 18
#: Words whose pairs are looked up together.
LOOKED_UP = 1 << 21
START, END, DIGIT, OTHER = 0, 1, 2, 3


def _symbols() -> np.ndarray:
    """The symbol of each code point below 128: letters have their own, marks share one."""
    table = np.full(128, OTHER, np.int32)
    table[48:58] = DIGIT
    table[97:123] = np.arange(4, 30)
    return table


ASCII = _symbols()
#: Of each byte: whether it begins a character of a word, and whether it is a symbol character.
IN_WORDS = ~np.isin(np.arange(256), list(b" \t\n\v\f\r")) & ((np.arange(256) & 0xC0) != 0x80)
MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def packed_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's letter runs, packed at 6 bits a symbol, and where each word's runs start.

    A word of n letters has n + 1 runs; the last one predicts its end. An item may
    hold several words with a zero character between them.
    """
    text = np.frombuffer("\0".join(words).lower().encode("utf-32-le") + bytes(4), np.uint32)
    symbols = ASCII[np.minimum(text, 127)]
    other = np.flatnonzero(text > 127)
    symbols[other] = 30 + text[other] % 34
    ends = text == 0
    symbols[ends] = END
    codes, inside = symbols.copy(), np.ones(len(text), bool)
    for back in range(1, ORDER):
        inside[:back] = False
        inside[back:] &= ~ends[:-back]
        codes[back:] |= np.where(inside[back:], symbols[:-back], START) << 6 * back
    return codes, np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])


def _letter_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``packed_runs`` of all words of the texts."""
    words = b"\n".join(texts).replace(b"\0", b"\1").split()
    return packed_runs([b"\0".join(words).decode(errors="replace")])


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of the last symbol of a run."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order].astype(np.float64)
        self.levels = []
        for length in range(ORDER, 0, -1):
            self.levels.append(self._level(codes, counts))
            # shorter runs count the different symbols that come before them
            codes, counts = np.unique(codes & ((1 << 6 * (length - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)

    @staticmethod
    def _level(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted runs with their discounted share, and sorted contexts with the share left to shorter runs."""
        n = [max(1, int((counts == k).sum())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])
        discount = discounts[np.minimum(counts, 3).astype(int)]
        contexts, of = np.unique(codes >> 6, return_inverse=True)
        totals = np.bincount(of, counts)
        return codes, (counts - discount) / totals[of], contexts, np.bincount(of, discount) / totals

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        """The place of each counted run, by its code, and the log probability at each place from 1."""
        codes = self.levels[0][0]
        places = np.zeros(1 << 6 * ORDER, np.int32)
        places[codes] = np.arange(1, len(codes) + 1)
        return places, np.concatenate([[0], self.log_probabilities(codes)])

    def of_counted(self, codes: np.ndarray) -> np.ndarray:
        """``log_probabilities`` of runs that the model has counted, at the price of a table in memory."""
        places, logs = self._known
        return logs[places[codes]]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        result = np.full(len(codes), 1 / 64)
        for length, (runs_, shares, contexts, rest) in zip(range(1, ORDER + 1), reversed(self.levels)):
            own = codes & ((1 << 6 * length) - 1)
            at = np.minimum(np.searchsorted(runs_, own), len(runs_) - 1)
            share = np.where(runs_[at] == own, shares[at], 0)
            at = np.minimum(np.searchsorted(contexts, own >> 6), len(contexts) - 1)
            result = share + np.where(contexts[at] == own >> 6, rest[at], 1) * result
        return np.log(result)


def count_runs(documents: DataFrame) -> DataFrame:
    """(code, times) of every letter run in the ``text`` of all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in (part for batch in batches for part in portions(batch, "text", MEASURED)):
            texts = [text for text in utf8(part.column("text")) if text and not text.isspace()]
            if texts:
                own, often = np.unique(_letter_runs(texts)[0], return_counts=True)
                codes.append(own.astype(np.int64))
                times.append(often)
            if len(codes) > 32:
                codes, times = ([x] for x in summed(np.concatenate(codes), np.concatenate(times)))
        codes, times = summed(np.concatenate(codes), np.concatenate(times))
        for start in range(0, len(codes), 50_000):
            part = slice(start, start + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(codes[part]), pa.array(times[part])], ["code", "times"])

    return (map_batches(documents.select("text"), counted, "code long, times long")
            .groupBy("code").agg(F.sum("times").alias("times")))


def _repeated_words(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that their text has twice or more; ``of`` has the text of each word."""
    if len(hashes) < 3:
        return np.zeros(len(hashes), bool)
    whole = np.flatnonzero(of[2:] == of[:-2])
    windows = mixed(runs(hashes, 3)[whole] + of[whole].astype(np.uint64))
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    twice = np.zeros(len(hashes) - 2, bool)
    twice[whole[order[np.concatenate([same, same + 1])]]] = True
    return np.pad(twice, (0, 2)) | np.pad(twice, 1) | np.pad(twice, (2, 0))


def _repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _features(texts: list[bytes], hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Code points in words, symbol characters, repeated lines, words in repeated windows of three of each text."""
    letters = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    of = np.repeat(np.arange(len(texts)), sizes)

    def in_each(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends], prepend=0)

    return [in_each(IN_WORDS[letters]), in_each(MARKS[letters]), np.array([_repeated_lines(text) for text in texts]),
            np.bincount(of[_repeated_words(hashes, of)], minlength=len(texts))]


MEASURES = ("log_perplexity", "log_spelling")


def _bands(points: DataFrame, width: float, least_spread: float) -> DataFrame:
    """(of, low, high) of each group ``of``: arrays with the ends of the band of each measure.

    A band reaches ``width`` spreads from the median. The spread comes from the median
    distance to it, which noise can't carry off while it has less than half the points.
    """
    middle = points.groupBy("of").agg(*(F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_middle") for m in MEASURES))
    spread = (points.join(F.broadcast(middle.withColumnRenamed("of", "own")), F.col("of").eqNullSafe(F.col("own")))
              .groupBy("of", *(f"{m}_middle" for m in MEASURES))
              .agg(*(F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_middle")), 0.5, 10_000).alias(m)
                     for m in MEASURES)))
    reach = {m: width * F.greatest(1.4826 * F.col(m), F.lit(least_spread)) for m in MEASURES}
    return spread.select("of", F.array(*(F.col(f"{m}_middle") - reach[m] for m in MEASURES)).alias("low"),
                         F.array(*(F.col(f"{m}_middle") + reach[m] for m in MEASURES)).alias("high"))


def language_bands(figures: DataFrame, width: float, least_spread: float, least_documents: int,
                   least_sources: int) -> tuple[DataFrame, DataFrame]:
    """The bands of languages with enough documents and sources, and one row with the band for all others.

    Every source of a language counts alike, however many documents it has: 99
    percentiles stand for it. The band for others spans those of all languages.
    """
    steps = [i / 100 for i in range(1, 100)]
    sources = written(figures.groupBy("language", "source").agg(
        F.count("*").alias("documents"), *(F.percentile_approx(m, steps, 10_000).alias(m) for m in MEASURES)), "sources")
    points = sources.select("language", F.explode(F.arrays_zip(*MEASURES)).alias("at")).select("language", "at.*")
    named = sources.agg(F.least(F.lit(least_sources), F.count_distinct(F.coalesce("source", F.lit("")))).alias("least"))
    enough = (sources.where("language is not null").groupBy("language")
              .agg(F.sum("documents").alias("documents"), F.count("*").alias("sources")).crossJoin(named)
              .where((F.col("documents") >= least_documents) & (F.col("sources") >= F.col("least"))).select("language"))
    own = written(_bands(points.join(enough, "language").withColumnRenamed("language", "of"), width, least_spread), "bands")
    if own.isEmpty():
        others = _bands(points.withColumn("of", F.lit(0)), width, least_spread)
    else:
        others = own.agg(*(F.array(*(end(F.col(name)[i]) for i in range(len(MEASURES)))).alias(name)
                           for name, end in (("low", F.min), ("high", F.max))))
    return own, others.select(F.col("low").alias("others_low"), F.col("high").alias("others_high"))


def quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
            least_words: int = 50, repeated_percent: int = 50, width: float = 5.5,
            least_spread: float = 0.01, source_column: str = "source", least_documents: int = 50,
            least_sources: int = 3) -> DataFrame:
    """Base figures and the perplexity verdict of every row.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_perplexity, kept). A row fails the base rules with fewer than
    ``least_words`` words or more than ``repeated_percent`` of them in repeated
    windows of three. Of the others, those are kept whose log perplexity is at most
    ``width`` spreads above their language's median, and that of whose spelling is
    within ``width`` spreads of its median; a spread is ``least_spread`` at least.

    All sources of a language have equal weight in its median and spread, so one large
    source of noise can't widen the band. Null languages and those with fewer than
    ``least_documents`` documents or ``least_sources`` sources (or all there are) may
    lie anywhere within the bands of the other languages. Without a source column all
    rows are of one source. Null and empty texts have no words and fail.
    """
    source = F.col(source_column) if source_column in documents.columns else F.lit(None)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(language_column).alias("language"), source.cast("string").alias("source"))
    counted = written(count_runs(rows), "letter_runs").toPandas()
    shared = pairs = None
    if len(counted):
        model = KneserNey(counted["code"].to_numpy(), counted["times"].to_numpy())
        shared = documents.sparkSession.sparkContext.broadcast(model)
        ends = counted["code"] % 64 == END
        pairs = WordPairs(rows, int(counted["times"][ends].sum()))

    def scored(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns, figures, *arrays = zip(*parts)
        words, sizes, halves, spelling = map(np.concatenate, arrays)
        whole = pairs.log_probabilities(words, sizes, halves, spelling) if len(words) else spelling
        of, figures = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(figures, axis=1)
        letters = np.maximum(sizes + figures[0], 1)
        perplexities = [-np.bincount(of, logs, len(sizes)) / letters for logs in (whole, spelling)]
        start = 0
        for own in columns:
            part = slice(start, start := start + own.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *(pa.array(column[part]) for column in (sizes, *figures)),
                 *(pa.array(column[part], mask=sizes[part] == 0) for column in perplexities)],
                ["id", "language", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "log_perplexity", "log_spelling"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in (part for batch in batches for part in portions(batch, "text", MEASURED)):
            texts = [text or b"" for text in utf8(part.column("text"))]
            hashes, sizes = hashed_words(texts)
            spelling = np.empty(0)
            if len(hashes):
                codes, starts = _letter_runs(texts)
                spelling = np.add.reduceat(shared.value.of_counted(codes), starts)
            parts.append((part.select(["id", "language", "source"]), np.stack(_features(texts, hashes, sizes)),
                          (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), sizes,
                          np.array([half(text) for text in texts]), spelling))
            size += len(hashes)
            if size > LOOKED_UP:
                yield from scored(parts)
                parts, size = [], 0
        if parts:
            yield from scored(parts)

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    figures = written(map_batches(
        rows, measured, f"id {types['id']}, language {types['language']}, source string, n_words long, "
                        "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double, "
                        "log_spelling double"), "figures")
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words")))
    figures = figures.withColumn("base_failed", failed)
    bands, others = language_bands(figures.where("not base_failed"), width, least_spread, least_documents, least_sources)
    low, high = F.coalesce("low", "others_low"), F.coalesce("high", "others_high")
    inside = ((F.col("log_perplexity") <= high[0]) & F.col("log_spelling").between(low[1], high[1]))
    return (figures.join(F.broadcast(bands), F.col("language") == F.col("of"), "left")
            .join(F.broadcast(others), F.lit(True), "left")
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "log_perplexity", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")))
