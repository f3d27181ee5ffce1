"""Words of many texts at once, found and hashed with array operations.

A word is a run of ASCII letters, digits and characters beyond ASCII. Letters
A-Z are lower-cased. Working on the UTF-8 bytes of a whole slice of texts keeps
the cost per word small without any Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, unless a single text is longer.
SLICE_BYTES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
for _a, _b in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
    IN_WORD[ord(_a) : ord(_b) + 1] = True

_BASE = 0x100000001B3
_powers: dict[str, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i mod 2**64`` for i below ``n``; kept for the next call."""
    key = str(base)
    if len(_powers.get(key, ())) < n:
        steps = np.full(1 << n.bit_length(), np.uint64(base))
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of texts. ``text_of`` numbers texts within the slice."""

    first: int
    n_texts: int
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray

    @cached_property
    def _sums(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
        return sums

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes, equal wherever the word stands."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        back = _powers_of(pow(_BASE, -1, 2**64), len(self.data))
        return mix((self._sums[ends] - self._sums[self.starts]) * back[self.starts])

    def key(self, first: int, count: int) -> bytes:
        """``count`` consecutive words joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first : first + count], self.ends[first : first + count]))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of all texts, in slices of ``size`` bytes unless a single text is longer; null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, n)
        at = offsets[first : last + 1] - offsets[first]
        lower = LOWER[data[offsets[first] : offsets[last]]]
        inside = np.concatenate(([False], IN_WORD[lower], [False]))
        cut = np.zeros(len(lower) + 1, bool)
        cut[at] = True
        before, after = inside[:-1], inside[1:]
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        yield Words(first, last - first, lower, at[:-1], starts, ends, np.searchsorted(at, starts, "right") - 1)
        first = last
