"""Streaming jobs over the raw tables, each run to completion.

Each job reads its table(s) as a stream (files in arrival order), runs with
a checkpoint until all available input is processed and returns its output
table. Output and checkpoint live in a new folder below the session's shared
checkpoint folder unless ``work`` names one; running again with the same
``work`` folder resumes from the saved progress.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.messaging import delivered, topic_messages
from eventlens.session import ensure_utc, path_exists, run_dir
from eventlens.sources.ingest import parse_access_log, parse_sensor_lines
from eventlens.sources.tables import table_path
from eventlens.streaming import jobs as J
from eventlens.streaming.buckets import BUCKETS, read_table
from eventlens.streaming.common import BATCH_SIZE, read_batches, read_latest, table_stream, watermarked
from eventlens.streaming.inboxes import inbox, live_inboxes
from eventlens.streaming.reports import Report

log = logging.getLogger(__name__)


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or run_dir(spark, name)


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return table_stream(spark, table_path(data_dir, table), batch_size=BATCH_SIZE)


def hot_items_stream(spark: SparkSession, data_dir: str, work: str | None = None, delay="0 seconds") -> DataFrame:
    """Top three items per window, each window appended once after it closes."""
    w = _work(spark, "hot_items_stream", work)
    J.hot_items(_stream(spark, data_dir, "user_behavior"), f"{w}/out", f"{w}/checkpoint", delay=delay)
    return read_batches(spark, f"{w}/out", "window_end timestamp, item_id bigint, cnt bigint, rnk int")


def hot_urls_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Top five URLs per window with 1 s delay and 60 s lateness; final rankings."""
    w = _work(spark, "hot_urls_stream", work)
    requests = parse_access_log(_stream(spark, data_dir, "access_lines")).good
    J.hot_urls(requests, f"{w}/counts", f"{w}/out", f"{w}/checkpoint")
    return read_latest(spark, f"{w}/out", ["window_end"], "window_end timestamp, url string, cnt bigint, rnk int")


def unique_visitors_stream(spark: SparkSession, data_dir: str, work: str | None = None, delay="0 seconds") -> DataFrame:
    """Hourly unique visitors, refreshed per micro-batch; latest value per hour."""
    w = _work(spark, "unique_visitors_stream", work)
    J.unique_visitors(_stream(spark, data_dir, "user_behavior"), f"{w}/out", f"{w}/checkpoint", delay=delay)
    return read_latest(spark, f"{w}/out", ["window_end"], "window_end timestamp, uv bigint")


def marketing_by_channel_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                delay="0 seconds") -> DataFrame:
    """Promotion counts per channel and behavior, each window appended once closed."""
    w = _work(spark, "marketing_by_channel_stream", work)
    ev = _stream(spark, data_dir, "marketing_events").where(F.col("behavior") != "UNINSTALL")
    J.windowed_counts(watermarked(ev.select("channel", "behavior", "ts"), "ts", delay), ["channel", "behavior"], f"{w}/out",
                      f"{w}/checkpoint", "1 hour", "10 seconds", with_start=True)
    return spark.read.parquet(f"{w}/out").select("window_start", "window_end", "channel", "behavior", "cnt")


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                 delay="0 seconds") -> DataFrame:
    """Clicks per province and window, each window appended once closed."""
    w = _work(spark, "ad_clicks_by_province_stream", work)
    clicks = watermarked(_stream(spark, data_dir, "ad_click_log").select("seq", "province", "ts"), "ts", delay)
    clicks = clicks.dropDuplicatesWithinWatermark(["seq"])
    J.windowed_counts(clicks, ["province"], f"{w}/out", f"{w}/checkpoint", "1 hour", "5 seconds")
    return spark.read.parquet(f"{w}/out").select("window_end", "province", "cnt")


def ad_blacklist_stream(spark: SparkSession, data_dir: str, work: str | None = None, cap: int = 100,
                        delay="0 seconds") -> DataFrame:
    """Daily click cap as a stream; returns the warnings (side output)."""
    w = _work(spark, "ad_blacklist_stream", work)
    J.ad_blacklist(_stream(spark, data_dir, "ad_click_log"), f"{w}/clicks", f"{w}/warnings", f"{w}/checkpoint",
                   cap, delay)
    return read_batches(spark, f"{w}/warnings", "user_id bigint, ad_id bigint, day date, ts timestamp, seq bigint")


def login_fail_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Adjacent failed logins per user with 5 s of disorder tolerated."""
    w = _work(spark, "login_fail_stream", work)
    J.login_failures(_stream(spark, data_dir, "login_log"), f"{w}/out", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/out")


def login_fail_bursts_stream(spark: SparkSession, data_dir: str, work: str | None = None, within="2 seconds", min_count: int = 2,
                             delay="5 seconds") -> DataFrame:
    """Periods with several failed logins of a user, each alerted once it can no longer change."""
    w = _work(spark, "login_fail_bursts_stream", work)
    J.login_bursts(_stream(spark, data_dir, "login_log"), f"{w}/out", f"{w}/checkpoint", within, min_count, delay)
    return spark.read.parquet(f"{w}/out")


def order_timeout_stream(spark: SparkSession, data_dir: str, work: str | None = None, within="15 minutes",
                         delay="0 seconds") -> DataFrame:
    """Order creations matched with their payment or timed out, as it happens; both outputs together."""
    w = _work(spark, "order_timeout_stream", work)
    J.order_timeouts(_stream(spark, data_dir, "order_log"), f"{w}/matched", f"{w}/timeouts", f"{w}/checkpoint", within, delay)
    schema = "order_id bigint, create_seq bigint, create_ts timestamp, pay_ts timestamp, status string"
    return read_batches(spark, f"{w}/matched", schema).unionByName(read_batches(spark, f"{w}/timeouts", schema))


def order_status_stream(spark: SparkSession, data_dir: str, work: str | None = None, horizon="15 minutes",
                        delay="0 seconds") -> DataFrame:
    """Order status settled a fixed horizon after each order's first event."""
    w = _work(spark, "order_status_stream", work)
    J.order_status(_stream(spark, data_dir, "order_log"), f"{w}/out", f"{w}/checkpoint", horizon=horizon, delay=delay)
    return spark.read.parquet(f"{w}/out")


def payment_reconcile_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                             delay="0 seconds") -> DataFrame:
    """Two-stream reconciliation; returns main and side outputs together."""
    w = _work(spark, "payment_reconcile_stream", work)
    J.payment_reconcile(_stream(spark, data_dir, "order_log"), _stream(spark, data_dir, "receipt_log"),
                        f"{w}/matched", f"{w}/unmatched_pays", f"{w}/unmatched_receipts", f"{w}/checkpoint",
                        delay=delay)
    schema = "tx_id string, order_id bigint, pay_ts timestamp, pay_channel string, receipt_ts timestamp, status string"
    parts = [read_batches(spark, f"{w}/{p}", schema) for p in ("matched", "unmatched_pays", "unmatched_receipts")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sensor_alerts_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Jump and rising alerts from reading lines, 1 s of disorder tolerated."""
    w = _work(spark, "sensor_alerts_stream", work)
    readings = parse_sensor_lines(_stream(spark, data_dir, "sensor_lines")).good
    J.sensor_alerts(readings, f"{w}/out", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/out")


def sensor_window_min_stream(spark: SparkSession, data_dir: str, work: str | None = None, size="10 seconds", slide="5 seconds",
                             offset="0 seconds") -> DataFrame:
    """Lowest temperature per sensor and window, each window appended once closed; 1 s of disorder tolerated."""
    w = _work(spark, "sensor_window_min_stream", work)
    J.sensor_minima(parse_sensor_lines(_stream(spark, data_dir, "sensor_lines")).good, f"{w}/out", f"{w}/checkpoint", size, slide, offset)
    return spark.read.parquet(f"{w}/out")


def sensor_latest_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each sensor's latest temperature, kept up to date however late readings arrive.

    The table is a bucketed one in shared storage; :func:`J.sensor_latest_in_database` keeps it in a database instead."""
    w = _work(spark, "sensor_latest_stream", work)
    J.sensor_latest(parse_sensor_lines(_stream(spark, data_dir, "sensor_lines")).good, f"{w}/table", f"{w}/checkpoint")
    return read_table(spark, f"{w}/table", J.LATEST).select("sensor", "temp")


def cell_table_stream(spark: SparkSession, data_dir: str, work: str | None = None, max_versions: int = 1,
                      buckets: int = BUCKETS) -> DataFrame:
    """The versioned cell table, changed as puts and deletes arrive; only buckets with changed rows are written."""
    w = _work(spark, "cell_table_stream", work)
    J.cell_table(_stream(spark, data_dir, "cell_puts"), f"{w}/table", f"{w}/checkpoint", max_versions, buckets)
    return read_table(spark, f"{w}/table", J.CELLS)


def _log_deliveries(batch_id: int, figures: dict) -> None:
    log.info("batch %d: %d sent, %d failed", batch_id, figures["success"], figures["error"])


def delivery_monitor_stream(spark: SparkSession, data_dir: str, work: str | None = None, report: Report = _log_deliveries) -> DataFrame:
    """Messages delivered and lost per topic and hour; ``report`` gets the numbers of each micro-batch as it ends."""
    w = _work(spark, "delivery_monitor_stream", work)
    J.delivery_counts(_stream(spark, data_dir, "send_log"), f"{w}/out", f"{w}/checkpoint", report)
    return read_latest(spark, f"{w}/out", ["topic", "window_end"], "topic string, window_end timestamp, success bigint, error bigint")


def live_inbox_stream(spark: SparkSession, data_dir: str, work: str | None = None, keep: int = 2) -> DataFrame:
    """Every user's inbox, kept up to date while posts, follow requests and deletions arrive."""
    w = _work(spark, "live_inbox_stream", work)
    inputs = [_stream(spark, data_dir, table) for table in ("posts", "follow_actions", "post_deletes")]
    live_inboxes(*inputs, f"{w}/tables", f"{w}/checkpoint", keep)
    return inbox(spark, f"{w}/tables")


def word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Word totals kept up to date across micro-batches; final table."""
    w = _work(spark, "word_count_stream", work)
    J.word_count(_stream(spark, data_dir, "documents"), f"{w}/out", f"{w}/checkpoint")
    return read_latest(spark, f"{w}/out", ["word"], "word string, cnt bigint")


def read_topics(spark: SparkSession, data_dir: str, topics=("hotitems", "sensor"), start: str = "earliest",
                work: str | None = None) -> DataFrame:
    """Messages of the listed topics landed from the message archive.

    With ``start="latest"`` only messages past each partition's last offset
    count. These offsets are taken when ``work`` is first used and kept there, so
    a later run goes on with all that has arrived since."""
    w = _work(spark, "read_topics", work)
    msgs = topic_messages(delivered(_stream(spark, data_dir, "send_log")), list(topics))
    if start == "latest":
        if not path_exists(spark, f"{w}/start/_SUCCESS"):
            sent = delivered(spark.read.parquet(table_path(data_dir, "send_log")))
            sent.groupBy("topic", "partition").agg(F.max("offset").alias("_end")).write.mode("overwrite").parquet(f"{w}/start")
        ends = spark.read.parquet(f"{w}/start")
        msgs = msgs.join(ends, ["topic", "partition"], "left").where(
            F.col("_end").isNull() | (F.col("offset") > F.col("_end"))
        ).drop("_end")
    elif start != "earliest":
        raise ValueError("start must be 'earliest' or 'latest'")
    J.land_messages(msgs, f"{w}/out", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/out").select("topic", "partition", "offset", "key", "value", "ts")
