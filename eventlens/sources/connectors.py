"""Connectors to external systems: message brokers, JDBC databases and
key-value or search stores.

Broker reads and writes use Spark's Kafka source and sink (the connector jar
must be on the classpath); a file-backed message archive with the same
columns can stand in for a live topic. Credentials always come from the
caller; nothing here holds connection details.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.messaging import MESSAGE_COLS, replay_in_order
from eventlens.session import path_exists


def _broker_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def read_topics_stream(spark: SparkSession, bootstrap: str, topics: list[str], start: str = "earliest",
                       options: dict | None = None) -> DataFrame:
    """Subscribe to topics as a stream: ``topic, partition, offset, key, value, ts``."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return _broker_rows(r.load())


def read_topic_range(spark: SparkSession, bootstrap: str, topic: str, partition: int, offset: int,
                     until: int | None = None, options: dict | None = None) -> DataFrame:
    """One partition of one topic from ``offset`` (until ``until``, exclusive) as a batch."""
    r = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("assign", json.dumps({topic: [partition]}))
         .option("startingOffsets", json.dumps({topic: {str(partition): offset}}))
         .option("endingOffsets", json.dumps({topic: {str(partition): until if until is not None else -1}})))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return _broker_rows(r.load())


def write_topic(df: DataFrame, bootstrap: str, topic: str | None = None, options: dict | None = None) -> None:
    """Send rows (``value``, optional ``key`` and ``partition``; ``topic``
    column unless given) waiting for all in-sync replicas."""
    cols = [c for c in ("topic", "partition", "key", "value") if c in df.columns]
    w = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("kafka.acks", "all")
    if topic is not None:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def replay_file_to_topic(lines: DataFrame, bootstrap: str, topic: str, partitions: int, order_col: str = "line_no") -> None:
    """Send every line as one message, in file order over the topic's ``partitions``."""
    write_topic(replay_in_order(lines, topic, partitions, order_col), bootstrap)


def read_archive_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file-backed message archive (Parquet files with message columns) read
    as a stream, one file per micro-batch in arrival order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path).select(*MESSAGE_COLS)


def read_source(spark: SparkSession, source: dict) -> DataFrame:
    """Read a table through a configurable source.

    ``{"table": "db.emp"}`` reads a catalog table, ``{"path": ..., "format":
    "parquet"}`` files, and ``{"format": "jdbc", "url": ..., "dbtable" or
    "query": ..., "user": ..., "password": ..., "partitionColumn": ...}`` a
    database through JDBC (partitioned reads when bounds are given).
    """
    if "table" in source:
        return spark.table(source["table"])
    fmt = source.get("format", "parquet")
    if fmt == "jdbc":
        opts = {k: str(v) for k, v in source.items() if k != "format"}
        return spark.read.format("jdbc").options(**opts).load()
    return spark.read.format(fmt).load(source["path"])


def _jdbc_execute(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> None:
    """Run one statement on the database through the JVM's JDBC driver."""
    jprops = spark._jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        jprops.setProperty(k, str(v))
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert(
    spark: SparkSession,
    updates: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict | None = None,
    column_types: str | None = None,
    newer: list[str] | None = None,
) -> None:
    """Merge ``updates`` into a database table by ``keys``: existing rows are
    updated, new ones inserted, others kept.

    The rows go to a staging table in parallel JDBC writes; one database-side
    ``MERGE`` then applies them, so no data passes through the driver and a
    replay of the same updates leaves the table unchanged. ``updates`` must
    hold one row per key. ``column_types`` (``"SENSOR VARCHAR(64)"``) sets
    staging column types where the database cannot compare Spark's defaults
    with the target's; an existing staging table keeps its definition. With
    ``newer``, a row is updated only if the update comes later in the order of these columns.
    """
    staging = f"{table}_STAGING"
    w = updates.write.format("jdbc").option("url", url).option("dbtable", staging).option("truncate", "true")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, str(v))
    w.mode("overwrite").save()
    cols = updates.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    later = [" AND ".join([*(f"s.{e} = t.{e}" for e in (newer or [])[:i]), f"s.{c} > t.{c}"]) for i, c in enumerate(newer or [])]
    changes = f" AND ({' OR '.join(later)})" if later else ""
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        + (f"WHEN MATCHED{changes} THEN UPDATE SET {sets} " if sets else "")
        + f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )
    _jdbc_execute(spark, url, merge, properties)


def write_hash_entries(entries: DataFrame, writer: Callable[[Iterable[Row]], None]) -> None:
    """Hand ``(name, field, value)`` rows to a caller-supplied writer per
    partition (for example a key-value client doing ``HSET name field value``).
    Entries are unique per field, so replays overwrite with the same values."""
    entries.foreachPartition(writer)


def write_documents(docs: DataFrame, path: str) -> None:
    """Add JSON documents keyed by ``line_no`` as the document id.

    Documents already in the index stay, and a replay of the same readings adds nothing."""
    spark = docs.sparkSession
    new = docs.select(F.col("line_no").alias("_id"), "index", "doc")
    if path_exists(spark, path):
        known = spark.read.schema("_id bigint, index string").json(path)
        new = new.join(known, ["_id", "index"], "left_anti")
    new.write.mode("append").partitionBy("index").json(path)
