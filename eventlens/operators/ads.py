"""Ad clicks: per-province sliding counts and the daily per-user, per-ad cap
that passes the first clicks and blacklists the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequence import running_total, time_chunk
from eventlens.operators.windows import window_counts

CLICK_COLS = ["seq", "user_id", "ad_id", "province", "city", "ts"]


def clicks(log: DataFrame) -> DataFrame:
    """One row per click: redeliveries share ``seq`` and are identical, so a
    hash ``distinct`` over the click columns keeps each click once."""
    return log.select(*CLICK_COLS).distinct()


def clicks_by_province(clicks_df: DataFrame, size="1 hour", slide="5 seconds") -> DataFrame:
    """Clicks per sliding window and province: ``window_end, province, cnt``."""
    c = window_counts(clicks_df.select("province", "ts"), ["province"], size, slide)
    return c.select("window_end", "province", "cnt")


def numbered_clicks(clicks_df: DataFrame, chunk="1 hour") -> DataFrame:
    """Each click with ``day`` (its UTC date) and ``n``, its position among the
    same user's clicks on the same ad that day in ``(ts, seq)`` order.

    The running count is chunked by hour so a click bot hammering one ad does
    not put its whole day into a single task.
    """
    d = clicks_df.withColumn("day", F.to_date("ts"))
    return running_total(
        d, ["user_id", "ad_id", "day"], ["ts", "seq"], None, time_chunk("ts", chunk), name="n"
    )


def cap_clicks(clicks_df: DataFrame, cap: int = 100) -> DataFrame:
    """Clicks that pass the daily cap: the first ``cap`` of each group."""
    return numbered_clicks(clicks_df).where(F.col("n") <= cap).select(*CLICK_COLS)


def click_blacklist(clicks_df: DataFrame, cap: int = 100) -> DataFrame:
    """One warning per group over the cap, naming its first refused click."""
    return numbered_clicks(clicks_df).where(F.col("n") == cap + 1).select(
        "user_id", "ad_id", "day", "ts", "seq"
    )
