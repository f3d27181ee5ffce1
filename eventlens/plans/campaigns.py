"""Jobs over app-promotion events (``marketing_events``) and ad clicks
(``ad_click_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import ads as A
from eventlens.operators import marketing as M
from eventlens.sources.tables import load


def marketing_by_channel(spark: SparkSession, data_dir: str, size="1 hour", slide="10 seconds") -> DataFrame:
    """Promotion events per channel and behavior in sliding windows, uninstalls excluded."""
    return M.marketing_by_channel(load(spark, data_dir, "marketing_events"), size, slide)


def marketing_total(spark: SparkSession, data_dir: str, size="1 hour", slide="10 seconds") -> DataFrame:
    """All promotion events per sliding window, uninstalls excluded."""
    return M.marketing_total(load(spark, data_dir, "marketing_events"), size, slide)


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each channel brings from click to download to install, and how many uninstall again."""
    return M.channel_conversion(load(spark, data_dir, "marketing_events"))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clicks(load(spark, data_dir, "ad_click_log", A.CLICK_COLS))


def ad_clicks_by_province(spark: SparkSession, data_dir: str, size="1 hour", slide="5 seconds") -> DataFrame:
    """Clicks per province in sliding windows, over all clicks (no cap)."""
    return A.clicks_by_province(_clicks(spark, data_dir), size, slide)


def cap_ad_clicks(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Clicks passing the daily per-user, per-ad cap."""
    return A.cap_clicks(_clicks(spark, data_dir), cap)


def ad_click_blacklist(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """One warning per user, ad and day over the cap."""
    return A.click_blacklist(_clicks(spark, data_dir), cap)


def ad_clicks_by_province_capped(
    spark: SparkSession, data_dir: str, cap: int = 100, size="1 hour", slide="5 seconds"
) -> DataFrame:
    """Province counts per sliding window over the clicks that pass the cap."""
    return A.clicks_by_province(A.cap_clicks(_clicks(spark, data_dir), cap), size, slide)
