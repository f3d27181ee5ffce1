"""Message-log jobs: topic contents, partition ranges, delivery counts, value
stamping, partition routing and file-to-topic replay.

Messages have the shape of a broker record: ``topic, partition, offset, key,
value, ts``. The producer's send log (``send_log``) holds every send attempt;
a send with a null ``offset`` never reached the broker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

MESSAGE_COLS = ["topic", "partition", "offset", "key", "value", "ts"]


def delivered(send_log: DataFrame) -> DataFrame:
    """Messages that reached the broker (the send has an offset)."""
    return send_log.where(F.col("offset").isNotNull()).select(*MESSAGE_COLS)


def topic_messages(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the listed topics (exact names)."""
    return messages.where(F.col("topic").isin(list(dict.fromkeys(topics))))


def topic_range(
    messages: DataFrame, topic: str, partition: int, offset: int, until: int | None = None
) -> DataFrame:
    """One partition of one topic from ``offset`` (inclusive) to ``until``
    (exclusive, unbounded when None)."""
    m = messages.where(
        (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= offset)
    )
    if until is not None:
        m = m.where(F.col("offset") < until)
    return m


def group_positions(commits: DataFrame, group: str) -> DataFrame:
    """Where a consumer group goes on: the offset of its last commit in each
    partition, even if an earlier one was higher. ``topic, partition, position``."""
    own = commits.where(F.col("group_id") == F.lit(group))
    return own.groupBy("topic", "partition").agg(F.max_by("offset", "seq").alias("position"))


def unread(messages: DataFrame, positions: DataFrame, reset: str = "earliest") -> DataFrame:
    """Messages at or after their partition's position. In partitions without
    one, ``reset`` decides: ``earliest`` reads everything, ``latest`` nothing."""
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    known = positions.select(F.struct("topic", "partition").alias("_place"), F.col("position").alias("_position"))
    placed = messages.join(known, F.struct("topic", "partition") == F.col("_place"), "left")
    keep = F.coalesce(F.col("offset") >= F.col("_position"), F.lit(reset == "earliest"))
    return placed.where(keep).select(*messages.columns)


def next_positions(read: DataFrame) -> DataFrame:
    """The position after the last message read of each partition: ``topic, partition, position``."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))


def delivery_figures() -> list[Column]:
    """Numbers of succeeded and failed sends, as aggregates ``success`` and ``error``."""
    return [F.count_if(F.col("offset").isNotNull()).alias("success"), F.count_if(F.col("offset").isNull()).alias("error")]


def delivery_summary(send_log: DataFrame) -> DataFrame:
    """Succeeded and failed sends over the whole log: ``success, error``."""
    return send_log.agg(*delivery_figures())


def observe_delivery(sends: DataFrame, name: str = "delivery") -> tuple[DataFrame, Observation]:
    """Count succeeded and failed sends as a side effect of whatever action
    runs on ``sends`` (for example the write that sends them). Returns the
    observed DataFrame and the :class:`Observation` whose ``get`` holds
    ``success`` and ``error`` once that action has finished."""
    obs = Observation(name)
    observed = sends.observe(
        obs,
        *delivery_figures(),
    )
    return observed, obs


def _at(at) -> Column:
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(round(at.timestamp() * 1_000_000))))
    return F.lit(at).cast("timestamp")


def stamp_messages(send_log: DataFrame, at=None) -> DataFrame:
    """Prefix every value with ``<epoch ms>,``; one time for the whole run
    (``at``, default the current time). Topic, partition, offset and key
    are unchanged."""
    return send_log.select(
        "topic", "partition", "offset", "key",
        F.concat(F.unix_millis(_at(at)).cast("string"), F.lit(","), F.col("value")).alias("value"),
    )


def route_messages(messages: DataFrame, target: str = "first", explicit: int | None = None, constant: int = 1) -> DataFrame:
    """Re-send to ``target``: partition ``explicit`` when given, else the
    partitioner's ``constant``. Keys and values unchanged."""
    part = F.lit(explicit if explicit is not None else constant).cast("int")
    return messages.select(F.lit(target).alias("topic"), part.alias("partition"), "key", "value")


def replay_lines(lines: DataFrame, topic: str = "hotitems") -> DataFrame:
    """One message per line, bad and empty ones included: ``topic, key, value``."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("value"))


def replay_in_order(lines: DataFrame, topic: str, partitions: int, order_col: str = "line_no") -> DataFrame:
    """:func:`replay_lines` with a ``partition``: each takes one range of lines, in order.

    So tasks can send at the same time, and every partition, and the partitions one
    after another, still hold the lines in file order."""
    ranges = lines.repartitionByRange(partitions, order_col).sortWithinPartitions(order_col)
    numbered = ranges.select("*", F.spark_partition_id().alias("partition"))
    return numbered.select(F.lit(topic).alias("topic"), "partition", F.lit(None).cast("string").alias("key"), "value")
