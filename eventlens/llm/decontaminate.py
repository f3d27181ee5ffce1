"""Benchmark decontamination: find test items inside documents, word by word.

Every window of ``n`` consecutive words of a benchmark item (the whole item if it
is shorter) is put in a set that is broadcast to the executors. Documents are
scanned once, where they are read: the hash of each window of document words is
looked up in the set, and hits are verified against the words themselves.
Nothing is shuffled. A benchmark too large for one broadcast is handled
in blocks, each with its own scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import free_name, prepare_workers, saved
from eventlens.llm.words import Words, mix, slices

WINDOW = 10
#: UTF-8 bytes of benchmark text in one broadcast set, unless one item is longer.
BLOCK_BYTES = 16 << 20

HITS = "n_words bigint, n_hit bigint, spans array<struct<start:int,end:int>>, items array<string>"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


def _window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` word hashes, by the place of its first word."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * _STEP + hashes[i : i + len(total)]
    return mix(total)


class WindowSet:
    """The windows of some benchmark items, by length in words."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.items: dict[bytes, set[str]] = {}
        found: dict[int, list[np.ndarray]] = {}
        names = [name for name, _ in items]
        for words in slices(pa.array([text for _, text in items], pa.string())):
            hashes = words.hashes()
            bounds = np.searchsorted(words.text_of, np.arange(words.n_texts + 1))
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                n = min(window, int(b - a))
                if n:
                    found.setdefault(n, []).append(_window_hashes(hashes[a:b], n))
                    for at in range(a, b - n + 1):
                        self.items.setdefault(words.key(at, n), set()).add(names[words.first + i])
        self.hashes = {n: np.unique(np.concatenate(h)) for n, h in found.items()}
        self.filters = {}
        for n, h in self.hashes.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][h >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each window that occurs in the texts."""
        hashes = words.hashes()
        for n, known in self.hashes.items():
            of = _window_hashes(hashes, n)
            at = np.flatnonzero(self.filters[n][of >> np.uint64(64 - _FILTER_BITS)])
            at = at[words.text_of[at] == words.text_of[at + n - 1]]
            near = np.minimum(np.searchsorted(known, of[at]), len(known) - 1)
            for i in at[known[near] == of[at]].tolist():
                if items := self.items.get(words.key(i, n)):
                    yield i, n, items


def _scan(texts: pa.Array, windows: WindowSet) -> pa.Array:
    """For each text the fields of ``HITS``; spans are byte ranges of the UTF-8 text."""
    n_words, n_hit, spans, items = [], [], [], []
    for words in slices(texts):
        hit = np.zeros(len(words.starts) + 1, np.int64)
        found: dict[int, set[str]] = {}
        for i, n, names in windows.hits(words):
            hit[i] += 1
            hit[i + n] -= 1
            found.setdefault(int(words.text_of[i]), set()).update(names)
        hit = np.cumsum(hit[:-1]) > 0
        n_words += np.bincount(words.text_of, minlength=words.n_texts).tolist()
        n_hit += np.bincount(words.text_of[hit], minlength=words.n_texts).tolist()
        for t in range(words.n_texts):
            items.append(sorted(found.get(t, ())))
            spans.append([])
            if t in found:
                a, b = np.searchsorted(words.text_of, (t, t + 1))
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b], [0]))))
                start = words.text_starts[t]
                spans[-1] = [
                    {"start": int(words.starts[a + i] - start), "end": int(words.ends[a + j - 1] - start)}
                    for i, j in zip(edges[::2], edges[1::2])
                ]
    return pa.StructArray.from_arrays(
        [
            pa.array(n_words, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            pa.array(items, pa.list_(pa.string())),
        ],
        names=["n_words", "n_hit", "spans", "items"],
    )


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in blocks that are small enough to broadcast."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n = 1 + 2 * size // block_bytes if size > block_bytes else 1
    for b in range(n):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == b) if n > 1 else items
        yield [(r.id if r.id is not None else "", r.text) for r in part.collect()]


def find_items(
    docs: DataFrame, benchmark: DataFrame, out: str, text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``out`` of :data:`HITS`.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window, ``spans`` gives those words as byte ranges of the UTF-8 text, and
    ``items`` the ids of the items found, sorted as text. Null and empty
    texts have no words. Items without words match nothing, repeated items count
    once per id, and a null item id is reported as the empty text.
    """
    prepare_workers(docs.sparkSession)
    n = 0
    for items in _blocks(benchmark, item_id, item_text, block_bytes):
        scan = _scanner(docs.sparkSession.sparkContext.broadcast(WindowSet(items, window)))
        if n:
            docs = saved(docs, "decontaminated")
            found = free_name(docs, "found")
            docs = docs.withColumn(found, scan(text_col))
            docs = docs.withColumn(out, F.arrow_udf(_merged, HITS)(F.col(out), F.col(found), F.col(text_col))).drop(found)
        else:
            docs = docs.withColumn(out, scan(text_col))
        n += 1
    return docs


def _scanner(windows):
    """The scan for the windows of a broadcast, as a column function."""

    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, windows.value)

    return F.arrow_udf(scan, HITS).asNondeterministic()


def _merged(a: pa.Array, b: pa.Array, texts: pa.Array) -> pa.Array:
    """Two results for the same texts as one."""
    raw = texts.cast(pa.binary()).to_pylist()
    out = []
    for x, y, text in zip(a.to_pylist(), b.to_pylist(), raw):
        spans: list[dict] = []
        for s in sorted(x["spans"] + y["spans"], key=lambda s: (s["start"], s["end"])):
            if spans and (s["start"] <= spans[-1]["end"] or not _n_words(text[spans[-1]["end"] : s["start"]])):
                spans[-1]["end"] = max(spans[-1]["end"], s["end"])
            else:
                spans.append(dict(s))
        hit = sum(_n_words(text[s["start"] : s["end"]]) for s in spans)
        out.append({"n_words": x["n_words"], "n_hit": hit, "spans": spans, "items": sorted({*x["items"], *y["items"]})})
    return pa.array(out, a.type)


def _n_words(piece: bytes) -> int:
    return sum(len(w.starts) for w in slices(pa.array([piece], pa.binary())))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs."""
    hits = free_name(docs, "hits")
    return find_items(docs, benchmark, hits, **options).where(F.col(f"{hits}.n_hit") == 0).drop(hits)


def without_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the words found in the benchmark cut out of their texts."""
    hits = free_name(docs, "hits")
    found = find_items(docs, benchmark, hits, text_col=text_col, **options)
    return found.withColumn(text_col, F.arrow_udf(_cut, "string")(F.col(text_col), F.col(f"{hits}.spans"))).drop(hits)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        for s in reversed(cuts or []):
            text = text[: s["start"]] + text[s["end"] :]
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def items_digest(items: Column) -> Column:
    """SHA-256 (lower-case hex) of the item ids joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)
