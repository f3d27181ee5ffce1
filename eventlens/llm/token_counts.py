"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

If the encoding of a prefix ends in token ``t``, then removing ``t`` leaves the
encoding of a shorter prefix. So the token count of each prefix is one
more than that of an earlier one, and a single pass finds them all: at each place, the last
token is the one vocabulary entry that ends there and may follow the last token before it.

Text splits into units, each a run of white space and the word after it, that
no token crosses. The counts within a unit are kept and used again wherever it
occurs. With the counts of all prefixes, the longest prefix within a budget, or
the cost of any cut, is a lookup instead of another encoding.
"""

from __future__ import annotations

import json
from array import array
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers


#: Units whose counts are kept in each Python process.
KEPT_UNITS = 600_000
#: Pairs of neighbouring tokens whose check is kept in each Python process.
KEPT_PAIRS = 500_000
#: Punctuation and other pieces of one or two characters whose counts are kept.
KEPT_SHORT = 20_000

#: White space as Unicode has it; Python's own notion takes in four control characters more.
SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPACE = regex.escape(SPACES, literal_spaces=True)
_UNIT = regex.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: How byte-level BPE splits text before merging.
_SPLIT = regex.compile(rf"'(?:[stmd]|re|ve|ll)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SUFFIXES = frozenset(["'s", "'t", "'m", "'d", "'re", "'ve", "'ll"])


def _byte_names() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies name the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes under the byte-level BPE tokenizer in a ``tokenizers`` JSON file.

    Special tokens of the file that occur in a text count as one token each, as
    the tokenizers library has it.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = _byte_names()
        raw = {token: bytes(names[c] for c in token) for token in spec["model"]["vocab"] if all(c in names for c in token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._ranks = {(raw[a], raw[b]): i for i, (a, b) in enumerate(pairs)}
        # Finds all tokens that end at each byte, the longest first. It takes text, so bytes are read as Latin-1.
        self._tokens = ahocorasick.Automaton()
        for token in raw.values():
            self._tokens.add_word(token.decode("latin-1"), token)
        self._tokens.make_automaton()
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._short: dict[str, list[int]] = {}
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._ends: dict[bytes, tuple[list, list]] = {}
        self._spaced: dict[str, bytes | None] = {}
        self._units: dict[str, bytes] = {}

    def _edges(self, token: bytes) -> tuple[list, list]:
        """The pieces that stood at the token's left and at its right end while it was merged.

        Each comes with the rank of the merge that took it in; the token itself
        with a rank beyond all others. A byte string that does not merge into one token has none.
        """
        known = self._ends.get(token)
        if known is None:
            none = len(self._ranks)
            parts = [token[i : i + 1] for i in range(len(token))]
            left, right = [], []
            while len(parts) > 1:
                rank, i = min((self._ranks.get(pair, none), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == none:
                    break
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            whole = len(parts) == 1
            known = self._ends[token] = ([*left, (token, none)], [*right, (token, none)]) if whole else ([], [])
        return known

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay apart when their bytes are merged as one piece.

        Merges run by rank, and a longer piece always has a higher rank than its
        parts. So it is enough to follow the two pieces that meet at the border and see
        whether their own merge would come before either is taken in on its own side.
        """
        left = self._edges(token)[0]
        if not before or not left:
            return bool(left)
        right = self._edges(before)[1]
        none, ranks, i, j = len(self._ranks), self._ranks, 0, 0
        while True:
            (x, x_until), (y, y_until) = right[i], left[j]
            rank = ranks.get((x, y), none)
            if rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == none:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _byte_counts(self, piece: bytes) -> list[int]:
        """Token counts of the prefixes of one pre-token, by length in bytes."""
        counts, last, pairs = [0], [b""], self._pairs
        if len(pairs) > KEPT_PAIRS:
            pairs.clear()
        for at, token in self._tokens.iter(piece.decode("latin-1")):
            if at + 1 < len(counts):
                continue
            start = at + 1 - len(token)
            pair = last[start], token
            apart = pairs.get(pair)
            if apart is None:
                apart = pairs[pair] = self._may_follow(*pair)
            if apart:
                counts.append(counts[start] + 1)
                last.append(token)
        return counts

    def _char_counts(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one pre-token, by length in characters, from 1."""
        known = self._short.get(piece)
        if known is None:
            known = self._byte_counts(piece.encode())
            known = known[1:] if piece.isascii() else [known[at] for at in accumulate(len(c.encode()) for c in piece)]
            if len(piece) <= 2 and len(self._short) < KEPT_SHORT:
                self._short[piece] = known
        return known

    def _plain(self, text: str) -> list[int]:
        """Counts of the prefixes of a piece of text without special tokens, from length 1."""
        counts: list[int] = []
        base = 0
        for unit in _UNIT.findall(text):
            pieces = _SPLIT.findall(unit)
            if len(pieces) == 1 and unit not in _SUFFIXES:
                ends = self._char_counts(unit)
                counts += [base + c for c in ends] if base else ends
                base += ends[-1]
                continue
            word = unit.lstrip(SPACES)
            run = len(unit) - len(word)
            # A prefix that ends in white space keeps the whole run together.
            counts += [base + c for c in self._char_counts(unit[:run])]
            done = 0
            for piece in pieces:
                ends = self._char_counts(piece)[:]
                if piece in _SUFFIXES:  # a part of a suffix is an apostrophe and letters
                    for n in range(2, len(piece)):
                        ends[n - 1] = ends[0] + self._char_counts(piece[1:n])[-1]
                counts += [base + c for c in ends[max(0, run - done) :]]
                base += ends[-1]
                done += len(piece)
        return counts

    def _unit(self, unit: str) -> bytes:
        """The change of the token count at each character of a unit, as 16-bit numbers."""
        known = self._units.get(unit)
        if known is None:
            counts: list[int] = []
            base, rest = 0, unit
            while self._special and (m := self._special.search(rest)):
                head = self._plain(rest[: m.end() - 1])
                before = self._plain(rest[: m.start()])[-1] if m.start() else 0
                counts += [base + c for c in head] + [base + before + 1]
                base, rest = base + before + 1, rest[m.end() :]
            counts += [base + c for c in (self._plain(rest) if rest else [])]
            known = array("h", map(sub, counts, [0, *counts])).tobytes()
            if len(self._units) > KEPT_UNITS // 4:
                self._units.clear()
            self._units[unit] = known
        return known

    def counts(self, text: str) -> np.ndarray:
        """The token count of each prefix of ``text``: entry ``i`` is for its first ``i`` characters."""
        return np.concatenate(([0], np.cumsum(np.frombuffer(self._changes(text), np.int16), dtype=np.int64)))

    def _changes(self, text: str) -> bytes:
        # Most white space is a single space or line end between words. Words are
        # then found by splitting at spaces, each standing for " word" or "\nword".
        first, *rest = text.replace("\n", " \n").split(" ")
        if len(self._spaced) > KEPT_UNITS:
            self._spaced.clear()
        try:
            if first.strip(SPACES) == first != "":
                return self._unit(first) + b"".join(map(self._spaced.__getitem__, rest))
        except (KeyError, TypeError):
            for word in set(rest).difference(self._spaced):
                body = word.removeprefix("\n")
                self._spaced[word] = self._new(word) if body.strip(SPACES) == body != "" else None
            if None not in map(self._spaced.__getitem__, rest):
                return self._unit(first) + b"".join(map(self._spaced.__getitem__, rest))
        return b"".join(map(self._unit, _UNIT.findall(text)))

    def _new(self, word: str) -> bytes:
        return self._unit(word if word[0] == "\n" else " " + word)

    def count(self, text: str) -> int:
        """Tokens of the whole text: the last of its prefix counts."""
        return int(np.frombuffer(self._changes(text), np.int16).sum(dtype=np.int64))

    def fit(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix of at most ``budget`` tokens."""
        return int(np.flatnonzero(self.counts(text) <= budget)[-1])


_loaded: dict[int, PrefixCounter] = {}


def _counter(spec) -> PrefixCounter:
    """The counter of a broadcast tokenizer, kept while the Python process lives."""
    if id(spec) not in _loaded:
        _loaded.clear()
        _loaded[id(spec)] = PrefixCounter(spec.value)
    return _loaded[id(spec)]


def token_counts(docs: DataFrame, tokenizer_path: str, out: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the exact token count of each whole text in column ``out``; 0 for null and empty texts.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that the driver can read.
    """
    return docs.withColumn(out, _udf(docs, tokenizer_path, "bigint", lambda c, t: c.count(t), pa.int64())(text_col))


def truncated(docs: DataFrame, tokenizer_path: str, budget: int, text_col: str = "text") -> DataFrame:
    """``docs`` with each text cut to its longest prefix of at most ``budget`` tokens; null stays null."""
    cut = _udf(docs, tokenizer_path, "bigint", lambda c, t: c.fit(t, budget), pa.int64())
    return docs.withColumn(text_col, F.substring(F.col(text_col), F.lit(1), cut(text_col).cast("int")))


def prefix_counts(docs: DataFrame, tokenizer_path: str, out: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token counts of all prefixes of each text in the array column ``out``."""
    return docs.withColumn(out, _udf(docs, tokenizer_path, "array<bigint>", lambda c, t: c.counts(t), pa.list_(pa.int64()))(text_col))


def _udf(docs: DataFrame, tokenizer_path: str, kind: str, answer, arrow_type: pa.DataType):
    prepare_workers(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        counter = _counter(spec)
        return pa.array([answer(counter, t) for t in pc.fill_null(texts, "").to_pylist()], arrow_type)

    return run
