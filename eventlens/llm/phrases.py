"""Fixed phrases of a corpus: word sequences far more common than chance would have it.

Every sequence of up to five words has a Rabin-Karp fingerprint, read off prefix
polynomials that numpy computes for a whole block of texts at once. Counting goes
by length: only fingerprints are shuffled, and only of sequences whose
parts are frequent themselves. A bitmap of fixed size marks the fingerprints found
frequent. It can let a rare sequence through, but never hides a frequent one.

In a last pass, each task groups the marked occurrences of a block by fingerprint, points to one
of them, and checks the others against its text. Only then are phrases written out as
text and counted by it, so colliding fingerprints cannot change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers, saved

LONGEST = 5
NO_LANGUAGE = "und"
#: Bytes of text handled at a time, unless a single piece is longer. Their arrays take some 60 times as much memory.
BLOCK_BYTES = 1 << 20
#: Fingerprints a task holds before it adds them up.
HELD_KEYS = 4 << 20
#: Phrases a task holds before it hands their counts on.
HELD_PHRASES = 400_000
#: Rows that a task hands to Spark at a time.
BATCH_ROWS = 1 << 18
#: Fingerprints are shortened before they are shuffled. A rare sequence may pass for a frequent one then, until the last pass.
SHUFFLED_BITS = 40
#: The bitmap of frequent fingerprints has ``2 ** BITMAP_BITS`` bits: 16 MB at any size of corpus.
BITMAP_BITS = 27
#: Bits in one row of the bitmap, as Spark's bitmap functions have it.
_ROW_BITS = 4096 * 8

BREAKS = b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)  # 0 for parts of words, 1 between words, 2 between pieces
_KIND[[*b" \t"]] = 1
_KIND[[*BREAKS]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``2 ** 64`` for ``i`` below ``n``."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class PrefixPolynomial:
    """Fingerprints of any stretches of a sequence of numbers, from one running sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers_of(_BASE, n), out=self._sums[1:])
        self._back = _powers_of(pow(_BASE, -1, 2**64), n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal stretches, wherever they stand."""
        return _mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


class Block:
    """The words of some texts, and the fingerprints of all sequences within pieces.

    ``bits`` shortens fingerprints, which makes collisions likely; counts stay right.
    """

    def __init__(self, parts: list[bytes], languages: list[str], bits: int = 64):
        self.data = _LOWER[np.frombuffer(b"\n".join(parts), np.uint8)]
        kind = _KIND[self.data]
        inside = np.concatenate(([False], kind == 0, [False]))
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        self._piece = np.searchsorted(np.flatnonzero(kind == 2), self.starts)
        self.names = sorted(set(languages))
        number = {name: i for i, name in enumerate(self.names)}
        begins = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        self.language = np.array([number[name] for name in languages])[np.searchsorted(begins, self.starts, "right") - 1]
        self._keep = np.uint64(2**bits - 1)

    @cached_property
    def _word_keys(self) -> np.ndarray:
        return PrefixPolynomial(self.data.astype(np.uint64) + np.uint64(1)).of(self.starts, self.ends) & self._keep

    @cached_property
    def _polynomial(self) -> PrefixPolynomial:
        return PrefixPolynomial(self._word_keys)

    @cached_property
    def _language_keys(self) -> np.ndarray:
        rows = [PrefixPolynomial(np.frombuffer(name.encode() + b"\n", np.uint8).astype(np.uint64)) for name in self.names]
        keys = np.array([p.of(np.array([0]), np.array([len(name.encode()) + 1]))[0] for p, name in zip(rows, self.names)], np.uint64)
        return keys[self.language]

    def sequences(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the ``k`` words from each word on: the fingerprint, and whether they stand in one piece."""
        n = max(0, len(self.starts) - k + 1)
        first = np.arange(n)
        keys = _mixed(self._polynomial.of(first, first + k) + self._language_keys[:n]) & self._keep
        return keys, self._piece[:n] == self._piece[k - 1 : k - 1 + n]

    @cached_property
    def _words(self) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(self.ends - self.starts)))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(self.data[_KIND[self.data] == 0])])

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """A number for each word, the same only for words of the same bytes."""
        return self._words.dictionary_encode().indices.to_numpy()

    def texts(self, first: np.ndarray, k: int) -> pa.Array:
        """The ``k`` words from each of ``first`` on, with single spaces between them."""
        words = [self._words.take(pa.array(first + i)) for i in range(k)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[Block]:
    """Blocks of bounded size. Long texts are cut between pieces, which no phrase crosses."""
    parts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw, at = text.as_buffer(), 0
            raw = raw.to_pybytes() if raw else b""
            while at < len(raw):
                end = len(raw)
                if end - at > BLOCK_BYTES:
                    end = max(raw.rfind(mark, at, at + BLOCK_BYTES) for mark in map(bytes, zip(BREAKS))) + 1
                    if not end:
                        later = [raw.find(mark, at + BLOCK_BYTES) for mark in map(bytes, zip(BREAKS))]
                        end = min((x + 1 for x in later if x >= 0), default=len(raw))
                parts.append(raw[at:end])
                languages.append(language)
                size, at = size + end - at, end
                if size >= BLOCK_BYTES:
                    yield Block(parts, languages, bits)
                    parts, languages, size = [], [], 0
    if parts:
        yield Block(parts, languages, bits)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(2**BITMAP_BITS - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _frequent_keys(texts: DataFrame, lengths: tuple[int, ...], bitmap, min_count: int, bits: int) -> DataFrame:
    """Fingerprints that occur ``min_count`` times or more, of sequences whose shorter parts are marked."""
    part = lengths[0] - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def added_up() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            for at in range(0, len(first), BATCH_ROWS):
                some = first[at : at + BATCH_ROWS + 1]
                counts = np.diff(some, append=len(keys))[:BATCH_ROWS]
                yield pa.RecordBatch.from_pydict({"key": keys[some[:BATCH_ROWS]].view(np.int64), "n": counts})

        for block in _blocks(batches, bits):
            if part:
                keys, whole = block.sequences(part)
                fine = np.concatenate(([0], np.cumsum(whole & _marked(bitmap.value, keys))))
            for k in lengths:
                keys, whole = block.sequences(k)
                if part:
                    first, inner = np.arange(len(keys)), k - part + 1
                    whole = whole & (fine[first + inner] - fine[first] == inner)
                held.append(keys[whole] & np.uint64(2**SHUFFLED_BITS - 1))
                n += len(held[-1])
            if n > HELD_KEYS:
                yield from added_up()
                n = 0
        if n:
            yield from added_up()

    keys = texts.mapInArrow(count, "key bigint, n bigint")
    return keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("key")


def _add_marks(bitmap: np.ndarray, keys: DataFrame) -> None:
    at = F.col("key").bitwiseAND(F.lit(2**BITMAP_BITS - 1))
    rows = keys.groupBy(F.floor(at / _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(at % _ROW_BITS).alias("bits"))
    for row, marks in rows.toLocalIterator():
        bitmap[row * _ROW_BITS // 8 :][: len(marks)] |= np.frombuffer(marks, np.uint8)


def phrase_counts(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang", bits: int = 64) -> DataFrame:
    """``lang``, ``phrase``, ``k`` and ``n``: all phrases of ``k`` words, one to five, that occur ``n >= min_count`` times in a language.

    Words are runs of characters other than spaces and tabs, with A-Z lower-cased; phrases
    do not cross ``.,;:!?`` or line ends, and their occurrences may overlap. The row with ``k`` 0 has the number of all words of
    the language. Null languages count as ``und``; null texts have no words. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    bitmap = np.zeros(2**BITMAP_BITS // 8, np.uint8)
    marks = None
    for lengths in ((1,), (2,), tuple(range(3, LONGEST + 1))):
        _add_marks(bitmap, _frequent_keys(texts, lengths, marks, min_count, bits))
        marks = spark.sparkContext.broadcast(bitmap.copy())

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def hold(block: Block, languages: np.ndarray, phrases: pa.Array, k: int, counts: np.ndarray) -> int:
            names = pa.array(block.names, pa.string()).take(pa.array(languages))
            held.append(pa.table([names, phrases, pa.array(np.full(len(counts), k, np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "k", "n"]))
            return len(counts)

        def added_up() -> pa.Table:
            sums = pa.concat_tables(held).group_by(["lang", "phrase", "k"], use_threads=False).aggregate([("n", "sum")])
            return sums.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "k", "n"])

        for block in _blocks(batches, bits):
            every = np.arange(len(block.names))
            n += hold(block, every, pa.array([""] * len(every)), 0, np.bincount(block.language, minlength=len(every)))
            for k in range(1, LONGEST + 1):
                keys, whole = block.sequences(k)
                found = np.flatnonzero(whole & _marked(marks.value, keys))
                _, first, group = np.unique(keys[found], return_index=True, return_inverse=True)
                model = found[first][group]
                same = block.language[found] == block.language[model]
                for i in range(k):
                    same &= block.word_numbers[found + i] == block.word_numbers[model + i]
                # Sequences that only share a fingerprint are counted one by one.
                places = np.concatenate((found[first], found[~same]))
                counts = np.concatenate((np.bincount(group[same], minlength=len(first)), np.ones((~same).sum(), np.int64)))
                n += hold(block, block.language[places], block.texts(places, k), k, counts)
            if n > 2 * HELD_PHRASES:
                held[:] = [added_up()]
                n = len(held[0])
                if n > HELD_PHRASES:
                    yield from held.pop().to_batches(BATCH_ROWS)
                    n = 0
        if held:
            yield from added_up().to_batches(BATCH_ROWS)

    counted = texts.mapInArrow(write_out, "lang string, phrase string, k int, n bigint").groupBy("lang", "phrase", "k").agg(F.sum("n").alias("n"))
    return counted.where((F.col("k") == 0) & (F.col("n") > 0) | (F.col("k") > 0) & (F.col("n") >= min_count))


def _words(start: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(
    docs: DataFrame, min_count: int = 100, top: int = 2000, absorbed_percent: int = 100, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Of each language the ``top`` phrases of two to five words by how much they exceed chance.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r`` occurrences, explain it best: the
    lowest ``score``, which is 1000 a n / (l r) rounded down with ``n`` words in the language. Among equal scores the earliest cut
    counts. Phrases are left out if a longer one holds them and has ``absorbed_percent`` of their occurrences. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. See :func:`phrase_counts` for words, nulls and empty tables.
    """
    counted = saved(phrase_counts(docs, min_count, text_col, lang_col), "phrases")
    known = counted.where("k > 0")
    phrases = counted.where("k > 1").withColumn("words", F.split("phrase", " "))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("k") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("k") - size + 1), lambda start: _words(start, size))))
    inner = phrases.where("k > 2").select("lang", F.explode(spans).alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    left = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < absorbed_percent * F.col("n")))

    cuts = left.select("lang", "phrase", F.col("n").alias("a"), "k", "words", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(F.lit(1), F.col("cut")).alias("first"), _words(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(counted.where("k = 0").select("lang", "n"), "lang")
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
