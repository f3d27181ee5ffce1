"""Word counts over text: final counts and running totals per occurrence.

A word is a non-empty piece of a line split at single spaces; lines are cut
at line feeds. Nothing else is normalised: case, tabs, carriage returns and
punctuation stay part of the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import floor_div
from eventlens.operators.sequence import by_chunk, running_total

#: Documents per chunk of the running count (see :mod:`eventlens.operators.sequence`). Larger chunks have fewer totals to shuffle, but fill tasks less evenly.
DOC_CHUNK = 512


def words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``word``."""
    pieces = F.explode(F.split(F.col(text_col), "[\n ]"))
    return docs.select(pieces.alias("word")).where(F.col("word") != "")


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences per distinct word: ``word, cnt`` (map-side combined)."""
    return words(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word with its position: ``doc_id, line, pos, word`` (1-based;
    ``pos`` counts only non-empty pieces of the line), after the other columns of its document."""
    kept = [c for c in docs.columns if c not in (id_col, text_col)]
    lines = docs.select(*kept, id_col, F.posexplode(F.split(F.col(text_col), "\n")).alias("_l", "_text"))
    toks = lines.select(
        *kept, id_col, (F.col("_l") + 1).cast("int").alias("line"),
        F.posexplode(F.filter(F.split("_text", " "), lambda w: w != "")).alias("_p", "word"),
    )
    return toks.select(*kept, id_col, "line", (F.col("_p") + 1).cast("int").alias("pos"), "word")


def running_word_count(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each occurrence with the word's running total in ``(doc_id, line, pos)``
    order. The count is chunked by blocks of documents so a very common
    word is spread over many tasks, and texts are shuffled before they are split into words."""
    placed = by_chunk(docs.select(id_col, text_col), floor_div(F.col(id_col), DOC_CHUNK))
    r = running_total(occurrences(placed, id_col, text_col), ["word"], [id_col, "line", "pos"], None, None, name="cnt")
    return r.select(id_col, "line", "pos", "word", "cnt")
