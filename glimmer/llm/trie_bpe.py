"""Byte-pair encoding and decoding that computes shared word prefixes once.

The encoding of a string ends in exactly one token, and what stands before that
token is encoded as if it stood alone. So one token per prefix, its last one, is
all there is to know. New words are visited in sorted order, which is a depth-first
walk of their trie: the stack of last tokens for the prefix that a word shares with
the one before stays, and only the rest of the word is worked out.

A token can follow another if no merge reaches across their boundary. That is
decided by taking both apart along the boundary, the later merge first, and asking
whether the parts that meet would have merged earlier than they were used up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, portions

#: How byte-level vocabularies of this family split a text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space other than single blanks and line breaks between words.
UNUSUAL = regex.compile(r"\s\s|[^\S \n]|^\s|\s$")
NEVER = 1 << 60
#: Bytes of text that are encoded together.
ENCODED = 1 << 21


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str, remembered: int = 200_000):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters = byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in saved["model"]["vocab"]}
        self.ids = {as_bytes[t]: i for t, i in saved["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in saved["added_tokens"]}
        for content in self.specials:
            self.ids.pop(content.encode(), None)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, self.specials))})") if self.specials else None
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        endings: dict[bytes, set[int]] = {}
        for token in self.ids:
            endings.setdefault(token[-4:], {1, 2, 3}).add(len(token))
        #: The lengths that tokens with the same last four bytes have, longest first.
        self.endings = {ending: tuple(sorted(lengths, reverse=True)) for ending, lengths in endings.items()}
        self.sizes = {i: len(token) for token, i in self.ids.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(saved["model"]["merges"]):
            left, right = (as_bytes[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[self.ids[left], self.ids[right]] = rank
            self.parts.setdefault(self.ids[left + right], (rank, self.ids[left], self.ids[right]))
        self.follows: dict[tuple[int, int], bool] = {}
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = remembered

    def can_follow(self, before: int, after: int) -> bool:
        """Whether ``before`` and ``after`` stay apart when they meet."""
        known = self.follows.get((before, after))
        if known is not None:
            return known
        x, y, x_used, y_used, apart = before, after, NEVER, NEVER, True
        while True:
            merge = self.merges.get((x, y), NEVER)
            if merge < x_used and merge <= y_used and merge != NEVER:  # of equal merges the left one comes first
                apart = False
                break
            x_made, y_made = self.parts.get(x), self.parts.get(y)
            if x_made is None and y_made is None:
                break
            if y_made is None or x_made is not None and x_made[0] > y_made[0]:
                x_used, x = x_made[0], x_made[2]
            else:
                y_used, y = y_made[0], y_made[1]
        if len(self.follows) > 1_000_000:
            self.follows.clear()
        self.follows[before, after] = apart
        return apart

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Each word's token ids as little-endian unsigned 32-bit integers."""
        lengths_of, short = self.endings, (3, 2, 1)
        ids, parts, follows, can_follow = self.ids, self.parts, self.follows, self.can_follow
        sizes, packed = self.sizes, self.packed
        last: list[int | None] = [None]  # by length of prefix: its last token, where it has been needed

        def settle(word: bytes, end: int) -> int:
            for length in lengths_of.get(word[end - 4:end] if end > 4 else word[:end], short):
                start = end - length
                if start < 0 or (token := ids.get(word[start:end])) is None:
                    continue
                if start:
                    before = last[start]
                    if before is None:
                        before = settle(word, start)
                    apart = follows.get((before, token))
                    if not (can_follow(before, token) if apart is None else apart):
                        continue
                elif length > 1 and token not in parts:  # no merges lead to this token
                    continue
                last[end] = token
                return token
            raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")

        found, previous = {}, b""
        for word in sorted(words):
            size = shared = min(len(word), len(previous))
            if word[:size] != previous[:size]:
                shared = 0
                while word[shared] == previous[shared]:
                    shared += 1
            last[shared + 1:] = [None] * (len(word) - shared)
            for end in range(shared + 64, len(word), 64):  # so that long words don't nest deeply
                settle(word, end)
            if last[-1] is None:
                settle(word, len(word))
            own, end = [], len(word)
            while end:  # the last token of what stands before the last token, and so on
                own.append(packed[last[end]])
                end -= sizes[last[end]]
            found[word] = b"".join(reversed(own))
            previous = word
        return found

    def _learn(self, units: set[str]) -> None:
        words = {unit: [w.encode() for w in SPLIT.findall(unit)] for unit in units if unit not in self.specials}
        encoded = self.encode_words({w for own in words.values() for w in own})
        for unit, own in words.items():
            self.units[unit] = encoded[own[0]] if len(own) == 1 else b"".join([encoded[w] for w in own])
        for unit in units & self.specials.keys():
            self.units[unit] = self.packed[self.specials[unit]]

    @staticmethod
    def _units(text: str) -> list[str]:
        """Parts of a text that are split into words independently of each other."""
        if UNUSUAL.search(text):
            return SPLIT.findall(text)
        parts = text.replace("\n", " \n").split(" ")
        return [parts[0], *(p if p[0] == "\n" else " " + p for p in parts[1:])]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        pieces: list[list[str]] = []
        for text in texts:
            if not text:
                pieces.append([])
            elif self.special is None or not self.special.search(text):
                pieces.append(self._units(text))
            else:
                own: list[str] = []
                for part in self.special.split(text):
                    own += [part] if part in self.specials else self._units(part) if part else []
                pieces.append(own)
        result: list[bytes | None] = []
        waiting = []
        for i, own in enumerate(pieces):
            try:
                result.append(b"".join(map(self.units.__getitem__, own)))
            except KeyError:
                result.append(None)
                waiting.append(i)
        for start in range(0, len(waiting), 256):
            group = waiting[start:start + 256]
            needed = {unit for i in group for unit in pieces[i]}
            if len(self.units) > self.remembered:  # what nobody has asked for since the last time goes
                self.older, self.units = self.units, {}
            fresh = needed - self.units.keys()
            self.units.update((unit, self.older[unit]) for unit in fresh & self.older.keys())
            self._learn(fresh - self.units.keys())
            for i in group:
                result[i] = b"".join(map(self.units.__getitem__, pieces[i]))
        return result

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", errors="replace")


def encode_documents(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(id, tokens, decoded) of every row: its token ids and the text they decode to.

    ``tokens`` is binary, little-endian unsigned 32-bit integers. Null texts count as
    empty and have no tokens. Rows stay apart even if they repeat an id. Memory grows with
    the length of a word, not with its square.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TrieEncoder(vocabulary_path)  # what it remembers ends with the task
        for batch in batches:
            for part in portions(batch, "text", ENCODED):
                ids = coder.encode_batch(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                    ["id", "tokens", "decoded"])

    return map_batches(rows, encoded, f"id {rows.schema['id'].dataType.simpleString()}, tokens binary, decoded string")
