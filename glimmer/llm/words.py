"""Words of a text and hashes of word runs."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * _ODD[0]
    values = values ^ (values >> np.uint64(29))
    values = values * _ODD[1]
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __init__(self, limit: int = 1 << 17):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and the number of words of each text.

    They equal those of ``WordHashes``. None are remembered, which is faster for large vocabularies.
    """
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum()), sizes


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one run of all its words."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total * _ODD[2] + hashes[i:len(hashes) - width + 1 + i])
    return total


def shingles(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The distinct word runs of a text, lower-cased in A-Z only, as sorted hashes.

    Words are what stands between ASCII white space (space, tab to carriage return).
    """
    return np.unique(runs(hashes.of((text or b"").lower().split()), width))
