"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Each word is closed by a terminator and written in all its rotations. Two words
that differ in one place have rotations that end in that place, so skipping the last
character of one gives either the same skipped rotation of the other (a
replacement) or a whole rotation of it (an insertion or deletion). Sorted by that
text, near words stand together. As the members of such a group differ in a single character, no
group is larger than the alphabet, and it is scanned for each member's near words at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers, saved

MIN_LENGTH = 6
#: Words a task holds before it hands their counts on.
HELD_WORDS = 400_000
END = "$"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: all words of ``min_length`` characters or more and how often they occur.

    Words are the longest runs of letters a-z and characters U+00C0 to U+00FF, with A-Z
    lower-cased. Null texts have none; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    runs = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(runs.findall((text or "").encode().lower()))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` with near words: ``word``, ``n_near`` and the most frequent one, ``best`` (``n``, ``word``).

    Among equally frequent near words the first in code-point order counts.
    """
    marked = words.select("word", "n", F.concat("word", F.lit(END)).alias("m"), F.length("word").alias("size"))

    def part(start, size):
        return F.substring("m", start, size)

    # Rotations that end in character i, without it. Deleting any one of equal neighbours gives the same word, so only the first counts.
    skipped = F.transform(F.sequence(F.lit(1), F.col("size")), lambda i: F.struct(
        F.concat(part(i + 1, F.col("size") + 1), part(F.lit(1), i - 1)).alias("key"), F.lit(True).alias("skipped"),
        ((i == 1) | (part(i, F.lit(1)) != part(i - 1, F.lit(1)))).alias("deletes")))
    whole = F.transform(F.sequence(F.lit(0), F.col("size")), lambda i: F.struct(
        F.concat(part(i + 1, F.col("size") + 1), part(F.lit(1), i)).alias("key"), F.lit(False).alias("skipped"), F.lit(False).alias("deletes")))
    rotations = marked.select("word", "n", F.explode(F.concat(skipped, whole)).alias("r")).select("r.*", "word", "n")

    groups = rotations.groupBy("key").agg(F.collect_list(F.struct("word", "n", "skipped", "deletes")).alias("group")).where(F.size("group") > 1)

    def neighbours(member):
        return F.filter("group", lambda other: (other.word != member.word) & F.when(other.skipped & member.skipped, True).otherwise(other.deletes | member.deletes))

    found = groups.select(F.explode(F.transform("group", lambda m: F.struct(
        m.word.alias("word"), F.transform(neighbours(m), lambda x: F.struct((-x.n).alias("less"), x.word.alias("word"))).alias("near")))).alias("m"))
    found = found.select("m.word", F.size("m.near").alias("n_near"), F.array_min("m.near").alias("near")).where("n_near > 0")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return best.select("word", "n_near", F.struct((-F.col("near.less")).alias("n"), F.col("near.word").alias("word")).alias("best"))


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each row of ``words`` (distinct ``word`` with count ``n``) with its usual spelling.

    ``form`` is the most frequent near word if it is at least ``ratio`` times as frequent as the word itself, else null, and
    ``form_n`` its count. ``root`` is where following the forms ends. ``n_near`` counts the near words.
    An empty table gives an empty result.
    """
    words = words.select("word", "n")
    near = near_words(words)
    usual = F.col("best.n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n"),
    )
    judged = saved(judged, "spellings")
    # Every form is ``ratio`` times as frequent as its variant, so chains are short; each step doubles how far they are followed.
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(docs: DataFrame, min_count: int = 5, min_length: int = MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """The :func:`variants` of all words of the texts with ``min_length`` characters and ``min_count`` occurrences or more."""
    counted = word_counts(docs, min_length, text_col)
    return variants(saved(counted.where(F.col("n") >= min_count), "words"))
