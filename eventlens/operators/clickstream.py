"""Cleaning the raw clickstream before shop reports read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import strip_ws
from eventlens.sources.ingest import Parsed

BEHAVIORS = ("pv", "cart", "fav", "buy")


def clean_events(behavior: DataFrame) -> Parsed:
    """Events with a known behaviour, by UTC ``day``; all others, unchanged, are bad.

    Rows that share a ``seq`` are one event. White space around the behaviour and its case do not matter. A missing
    category becomes that of the item where all events of the item that name one agree. Only events without a
    category are joined for that, so a popular item does not gather its events in one task.
    """
    events = behavior.dropDuplicates(["seq"]).withColumn("_clean", F.lower(strip_ws("behavior")))
    known = F.coalesce(F.col("_clean").isin(*BEHAVIORS), F.lit(False))
    good = events.where(known).select(
        F.to_date("ts").alias("day"), "seq", "user_id", "item_id", "category_id", F.col("_clean").alias("behavior"), "ts"
    )
    named = behavior.groupBy("item_id").agg(F.min("category_id").alias("_named"), F.max("category_id").alias("_last")).where("_named = _last")
    missing = good.where("category_id IS NULL").join(named, "item_id", "left").withColumn("category_id", F.col("_named"))
    filled = good.where("category_id IS NOT NULL").unionByName(missing.select(*good.columns))
    return Parsed(filled, events.where(~known).drop("_clean"))
