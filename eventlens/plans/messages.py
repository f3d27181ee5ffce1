"""Jobs over the producer's send log (``send_log``) and raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import messaging as MS
from eventlens.session import run_dir
from eventlens.sources import stores
from eventlens.sources.ingest import ingest, parse_behavior_values
from eventlens.sources.tables import load


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.delivered(load(spark, data_dir, "send_log"))


def read_topic_range(
    spark: SparkSession, data_dir: str, topic: str = "sensor", partition: int = 0, offset: int = 2, until=None
) -> DataFrame:
    """One partition of one topic from an offset onward, from the message archive."""
    return MS.topic_range(_messages(spark, data_dir), topic, partition, offset, until)


def resume_consumer_group(
    spark: SparkSession, data_dir: str, group: str = "bigdata", topics=None, reset: str = "earliest",
    target: str | None = None,
) -> DataFrame:
    """Read what a consumer group has not processed yet, and commit its new positions.

    Messages go to ``<target>/messages`` first and positions to ``<target>/positions`` after
    them, so a stop between the two repeats messages but loses none. Positions kept there by
    earlier runs go before those of ``offset_commits``; a second run thus returns no rows.
    With ``reset="latest"``, partitions without a position get one at their end, from where the next run goes on.
    """
    path = target or run_dir(spark, "consumer_group")
    messages = _messages(spark, data_dir)
    if topics is not None:
        messages = MS.topic_messages(messages, list(topics))
    positions = MS.group_positions(load(spark, data_dir, "offset_commits"), group)
    kept = stores.current(spark, f"{path}/positions")
    if kept is not None:
        own = kept.where(F.col("group_id") == F.lit(group)).drop("group_id")
        positions = stores.without(positions, own, ["topic", "partition"]).unionByName(own)
    read = stores.send(MS.unread(messages, positions, reset), f"{path}/messages")
    passed = read if reset == "earliest" else read.unionByName(stores.without(messages, positions, ["topic", "partition"]))
    committed = MS.next_positions(passed).withColumn("group_id", F.lit(group))
    stores.upsert(committed, f"{path}/positions", ["group_id", "topic", "partition"])
    return read


def behavior_topic_ingest(
    spark: SparkSession, data_dir: str, topic: str = "hotitems", quarantine_path: str | None = None
) -> DataFrame:
    """Typed behaviour rows from clickstream messages; bad values are quarantined."""
    msgs = MS.topic_messages(_messages(spark, data_dir), [topic])
    parsed = parse_behavior_values(msgs)
    return ingest(parsed, quarantine_path or run_dir(spark, "behavior_quarantine"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded and failed sends over the whole send log."""
    return MS.delivery_summary(load(spark, data_dir, "send_log", ["offset"]))


def stamp_messages(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Every outgoing value prefixed with the send time in epoch milliseconds."""
    return MS.stamp_messages(load(spark, data_dir, "send_log"), at)


def route_messages(
    spark: SparkSession, data_dir: str, target: str = "first", explicit=None, constant: int = 1, topics: str | None = None
) -> DataFrame:
    """Send delivered messages on to a target topic with the chosen partition.

    ``topics`` is the folder of the file-backed topic, by default a new one below the shared checkpoint folder."""
    routed = MS.route_messages(_messages(spark, data_dir), target, explicit, constant)
    return stores.send(routed, topics or run_dir(spark, "topic"))


def replay_access_log_to_topic(
    spark: SparkSession, data_dir: str, topic: str = "hotitems", partitions: int = 8, topics: str | None = None
) -> DataFrame:
    """Send every raw log line as one message of ``topic``, in line order over its ``partitions``."""
    messages = MS.replay_in_order(load(spark, data_dir, "access_lines"), topic, partitions)
    return stores.send(messages, topics or run_dir(spark, "topic")).select("topic", "key", "value")
