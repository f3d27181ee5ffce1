"""App-promotion counts per sliding window, by channel and behavior or in total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import window_counts

#: Behavior excluded from promotion counts.
UNINSTALL = "UNINSTALL"
#: Labels of the all-channel total row.
TOTAL_CHANNEL = "appMarketing"
TOTAL_BEHAVIOR = "total"
#: Steps of a user's way through a channel, in order, and the column that counts each.
FUNNEL = {"CLICK": "clicked", "DOWNLOAD": "downloaded", "INSTALL": "installed", "UNINSTALL": "uninstalled"}


def promotions(events: DataFrame) -> DataFrame:
    """Events that count: every row whose behavior is not exactly ``UNINSTALL``."""
    return events.where(F.col("behavior") != F.lit(UNINSTALL))


def marketing_by_channel(events: DataFrame, size="1 hour", slide="10 seconds") -> DataFrame:
    """Rows per window, channel and behavior (a null channel is its own group)."""
    c = window_counts(promotions(events.select("channel", "behavior", "ts")), ["channel", "behavior"], size, slide)
    return c.select("window_start", "window_end", "channel", "behavior", "cnt")


def marketing_total(events: DataFrame, size="1 hour", slide="10 seconds") -> DataFrame:
    """Rows per window over all channels and behaviors."""
    c = window_counts(promotions(events.select("behavior", "ts")), [], size, slide)
    return c.select(
        "window_start",
        "window_end",
        F.lit(TOTAL_CHANNEL).alias("channel"),
        F.lit(TOTAL_BEHAVIOR).alias("behavior"),
        "cnt",
    )


def channel_conversion(events: DataFrame) -> DataFrame:
    """Users of each channel who reached each step of :data:`FUNNEL`.

    A step counts from its first event at or after the user's previous step
    in the same channel; null is a channel of its own, and events without a
    user do not count. Each step reads only its own events and keeps one row
    per user and channel. Returns ``channel, clicked, downloaded, installed,
    uninstalled``.
    """
    who = F.struct("user_id", "channel")  # compares null channels as equal
    known = events.where(F.col("user_id").isNotNull())
    (first, reached), *later = FUNNEL.items()
    steps = known.where(F.col("behavior") == first).groupBy(who.alias("who")).agg(F.min("ts").alias(reached))
    for behavior, name in later:
        step = known.where(F.col("behavior") == behavior).select(who.alias("_who"), F.col("ts").alias("_ts"))
        joined = steps.join(step, (F.col("who") == F.col("_who")) & (F.col("_ts") >= F.col(reached)), "left")
        steps = joined.groupBy(*steps.columns).agg(F.min("_ts").alias(name))
        reached = name
    return steps.groupBy(F.col("who.channel").alias("channel")).agg(*[F.count(c).alias(c) for c in FUNNEL.values()])
