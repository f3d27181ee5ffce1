"""Exact deduplication with a heavy-hitter split.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; null counts as the empty text. A Misra-Gries pass
(Spark's ``freqItems``) names the few digests that may be frequent. Their exact
counts and first documents fit in a broadcast of at most ``1 / support`` rows, so copies
of frequent texts are settled where they are read and never shuffled. All other
digests go through an ordinary shuffle, in which no group can be large.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import free_name, saved

#: A digest on more than this share of all rows is certain to be found frequent.
SUPPORT = 0.001

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text in UTF-8 with white space normalised."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def _frequent(rows: DataFrame, support: float) -> DataFrame:
    """Of each candidate of the Misra-Gries pass: digest, exact count and first row.

    ``rows`` has ``digest`` and ``place``; the lowest ``place`` of a digest comes first.
    """
    key = F.xxhash64("digest")
    candidates = rows.select(key.alias("key")).freqItems(["key"], support).select(F.explode("key_freqItems").alias("key"))
    return (
        rows.withColumn("key", key)
        .join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("size"))
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts. Exactly one row of a group
    has ``kept``; where rows share that id, any one of them. Null ids come last:
    ``keep_id`` is null only if the whole group has none. An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = saved(docs.select(place.alias("place"), text_digest(F.col(text_col)).alias("digest")), "digests")
    frequent = saved(_frequent(rows, support), "frequent-digests")
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    others = marked.where(F.col("size").isNull()).select("digest", "place")
    groups = others.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    every = marked.where(F.col("size").isNotNull()).unionByName(others.join(groups, "digest"))
    return every.select(
        F.col("place.id").alias("doc_id"),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("place.row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id.

    Copies of frequent texts are dropped as they are read. The rest are ranked
    within their digest, which Spark limits to one row per digest and task
    before it shuffles. Null ids come last; ties keep any one row.
    """
    digest, first = free_name(docs, "digest"), free_name(docs, "first_id")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    rows = saved(docs.select(place.alias("place"), text_digest(F.col(text_col)).alias("digest")), "digests")
    frequent = saved(_frequent(rows, support), "frequent-digests")
    winners = frequent.select(F.col("digest").alias(digest), F.col("first").alias(first))
    left = (
        docs.withColumn(digest, text_digest(F.col(text_col)))
        .join(F.broadcast(winners), digest, "left")
        .where(F.col(first).isNull() | F.col(f"{first}.id").eqNullSafe(F.col(id_col)))
    )
    rank = free_name(left, "rank")
    order = Window.partitionBy(digest).orderBy(F.col(id_col).asc_nulls_last())
    return left.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
