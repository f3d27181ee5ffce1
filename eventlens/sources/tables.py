"""Loading the raw Parquet tables the jobs read.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Columns are
selected right at the scan so Catalyst prunes the rest (``ReadSchema`` in the
plan lists only what a job uses) and filters applied later are pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import ensure_utc

#: The raw event tables and their columns, in stored order.
TABLE_COLUMNS = {
    "user_behavior": ["seq", "user_id", "item_id", "category_id", "behavior", "ts"],
    "access_lines": ["line_no", "value"],
    "marketing_events": ["user_id", "behavior", "channel", "ts"],
    "ad_click_log": ["seq", "user_id", "ad_id", "province", "city", "ts"],
    "login_log": ["seq", "user_id", "ip", "event_type", "ts"],
    "order_log": ["seq", "order_id", "event_type", "tx_id", "ts"],
    "receipt_log": ["tx_id", "pay_channel", "ts"],
    "sensor_lines": ["line_no", "value"],
    "posts": ["post_key", "author", "ts", "content"],
    "follow_actions": ["follower", "followee", "action", "ts"],
    "cell_puts": ["seq", "row_key", "family", "qualifier", "version", "value", "op"],
    "send_log": ["topic", "partition", "offset", "key", "value", "ts", "error"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally projecting columns at the scan."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def schema_of(spark: SparkSession, data_dir: str, name: str):
    """The stored schema of a table (used to declare streaming sources)."""
    return spark.read.parquet(table_path(data_dir, name)).schema
