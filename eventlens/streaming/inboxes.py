"""Inboxes kept up to date while posts, follow requests and deletions arrive.

Three tables grow with the stream, each an upsert log: ``content`` (posts by key, also those
deleted before they arrived), ``relation`` (the last request of each pair) and ``inbox`` (what
each follower sees of each author). A micro-batch first brings content and relation up to date, then rewrites the
inbox entries of the pairs it touches. All merges go by the times in the data, so the order of
arrival does not matter, and a batch that is repeated writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import feed as FD
from eventlens.streaming.common import read_latest, run, write_batch

CONTENT = "post_key string, author string, ts timestamp, content string, deleted boolean"
RELATION = "follower string, followee string, action string, ts timestamp, rank int"
INBOX = "follower string, author string, post_key string, ts timestamp"


def _as_events(posts: DataFrame, actions: DataFrame, deletes: DataFrame) -> DataFrame:
    """The three inputs as one stream: a column for each kind, two of them null."""
    kinds = {
        "post": (posts, F.struct("post_key", "author", "ts", "content")),
        "request": (FD.actions(actions), F.struct("follower", "followee", "action", "ts", "rank")),
        "gone": (deletes.where("post_key IS NOT NULL"), F.struct("post_key")),
    }
    parts = [df.select(row.alias(kind)) for kind, (df, row) in kinds.items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)


def live_inboxes(posts: DataFrame, actions: DataFrame, deletes: DataFrame, output: str, checkpoint: str, keep: int = 2) -> None:
    """Keep the tables below ``output`` up to date; :func:`inbox` reads the entries.

    ``posts``, ``actions`` and ``deletes`` are streams. Inboxes hold the newest ``keep`` posts of each followed author."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()

        def table(name: str, keys: list[str], schema: str, before: int) -> DataFrame:
            return read_latest(spark, f"{output}/{name}", keys, schema, before)

        gone = batch.where("gone IS NOT NULL").select("gone.post_key").withColumn("deleted", F.lit(True))
        new = batch.where("post IS NOT NULL").select("post.*").withColumn("deleted", F.lit(False))
        new = new.unionByName(gone, allowMissingColumns=True)
        old = table("content", ["post_key"], CONTENT, batch_id).join(new.select("post_key").distinct(), "post_key", "left_semi")
        deleted = F.max("deleted")
        merged = old.unionByName(new).groupBy("post_key").agg(
            F.max("author").alias("author"), F.max("ts").alias("ts"), F.when(~deleted, F.max("content")).alias("content"), deleted.alias("deleted"))
        write_batch(merged, f"{output}/content", batch_id)

        asked = batch.where("request IS NOT NULL").select("request.*")
        old = table("relation", FD.PAIR, RELATION, batch_id).join(asked.select(*FD.PAIR).distinct(), FD.PAIR, "left_semi")
        last = old.unionByName(asked).groupBy(*FD.PAIR).agg(F.max_by(F.struct("action", "ts", "rank"), F.struct("ts", "rank")).alias("last"))
        write_batch(last.select(*FD.PAIR, "last.*"), f"{output}/relation", batch_id)

        content = table("content", ["post_key"], CONTENT, batch_id + 1)
        edges = table("relation", FD.PAIR, RELATION, batch_id + 1).where(F.col("action") == FD.FOLLOW).select("follower", F.col("followee").alias("author"))
        written = spark.read.schema(CONTENT).parquet(f"{output}/content/_batch={batch_id}").select("author").distinct()
        pairs = edges.join(written, "author", "left_semi").unionByName(asked.select("follower", F.col("followee").alias("author"))).distinct()
        newest = FD.newest_posts(content.where("NOT deleted").join(pairs.select("author").distinct(), "author", "left_semi"), keep)
        # A pair without entries leaves a row with a null post, in place of those it had.
        entries = edges.join(newest, "author")
        write_batch(pairs.join(entries, ["follower", "author"], "left").select("follower", "author", "post_key", "ts"), f"{output}/inbox", batch_id)
        batch.unpersist()

    run(_as_events(posts, actions, deletes).writeStream.foreachBatch(update), checkpoint)


def inbox(spark, output: str) -> DataFrame:
    """All inbox entries as of the last finished batch: ``follower, author, post_key, ts``."""
    return read_latest(spark, f"{output}/inbox", ["follower", "author"], INBOX).where("post_key IS NOT NULL")
