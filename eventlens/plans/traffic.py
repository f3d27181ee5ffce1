"""Jobs over the shop clickstream (``user_behavior``) and the web-server log
(``access_lines``): trending items and URLs, printed rankings, page views and
unique visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import baskets
from eventlens.operators import traffic as T
from eventlens.operators.clickstream import clean_events
from eventlens.session import run_dir
from eventlens.sources import stores
from eventlens.sources.ingest import ingest, parse_access_log
from eventlens.sources.tables import load

BEHAVIOR_COLS = ["seq", "user_id", "item_id", "behavior", "ts"]


def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "user_behavior", BEHAVIOR_COLS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests of the web-server log; unparseable lines are skipped."""
    return parse_access_log(load(spark, data_dir, "access_lines")).good


def hot_items(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` viewed items per sliding window of the clickstream."""
    return T.hot_items(_behavior(spark, data_dir), size, slide, n)


def hot_items_by_category(
    spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3
) -> DataFrame:
    """Top ``n`` viewed items per category and sliding window of the clickstream."""
    behavior = load(spark, data_dir, "user_behavior", [*BEHAVIOR_COLS, "category_id"])
    return T.hot_items_by_category(behavior, size, slide, n)


def user_sessions(spark: SparkSession, data_dir: str, gap="30 minutes") -> DataFrame:
    """Visits of each user: how long they lasted and what they led to."""
    return T.user_sessions(_behavior(spark, data_dir), gap)


def bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every item the ``n`` others that most of its buyers also bought."""
    return baskets.bought_together(load(spark, data_dir, "user_behavior", ["user_id", "item_id", "behavior"]), n)


def recommend_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every buyer the ``n`` items they lack that buyers of their items bought most."""
    bought = baskets.purchases(load(spark, data_dir, "user_behavior", ["user_id", "item_id", "behavior"]))
    return baskets.recommend_items(stores.replace(bought, run_dir(spark, "purchases")), n)


def clickstream_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the clickstream into a clean table by day, and return that table.

    Clean events go to ``<target>/events``, one folder per day, and those of unknown behaviour
    to ``<target>/quarantine``. An event loaded before is not added again."""
    path = target or run_dir(spark, "clickstream")
    parsed = clean_events(load(spark, data_dir, "user_behavior", [*BEHAVIOR_COLS, "category_id"]))
    stores.add_new(parsed.bad, f"{path}/quarantine", "seq")
    return stores.add_new(parsed.good, f"{path}/events", "seq", by="day")


def active_users_trailing(spark: SparkSession, data_dir: str, spans=(24, 168), target: str | None = None) -> DataFrame:
    """Visitors of the last ``spans`` hours at every hour with a view, estimated from hourly summaries.

    The summaries are kept in ``target``, by default a new folder. A later run with the same
    folder reads only clicks of a higher ``seq`` than it has seen, and adds them to their hours, late ones too."""
    path = f"{target or run_dir(spark, 'active_users')}/hours"
    clicks, known = _behavior(spark, data_dir), stores.current(spark, path)
    last = None if known is None else known.agg(F.max("last_seq")).first()[0]
    if last is not None:
        clicks = clicks.where(F.col("seq") > last)
    new = T.hourly_visitors(clicks)
    hours = stores.replace(new if known is None else T.merged_visitors(new.unionByName(known)), path)
    return T.trailing_visitors(hours, list(spans))


def hot_items_report(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """One printable text block per window with its top viewed items."""
    return T.hot_items_report(hot_items(spark, data_dir, size, slide, n))


def window_average(
    spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", truncate: bool = False
) -> DataFrame:
    """Mean view time of each item per sliding window."""
    return T.window_average(_behavior(spark, data_dir), size, slide, truncate)


def access_log_ingest(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Typed requests from raw log lines; bad lines go to a quarantine table.

    Without an explicit ``quarantine_path`` the quarantine is written to a new
    folder below the session's shared checkpoint folder.
    """
    parsed = parse_access_log(load(spark, data_dir, "access_lines"))
    if quarantine_path is None and not strict:
        quarantine_path = run_dir(spark, "access_log_quarantine")
    return ingest(parsed, quarantine_path, strict)


def hot_urls(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """Top ``n`` requested URLs per sliding window of the web-server log."""
    return T.hot_urls(requests(spark, data_dir), size, slide, n)


def hot_urls_report(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """One printable text block per window with its top requested URLs."""
    return T.hot_urls_report(hot_urls(spark, data_dir, size, slide, n))


def page_views(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    return T.page_views(_behavior(spark, data_dir), size)


def unique_visitors(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    return T.unique_visitors(_behavior(spark, data_dir), size)


def unique_visitors_bitmap(
    spark: SparkSession, data_dir: str, size="1 hour", bits: int = 1 << 29, seed: int = 61
) -> DataFrame:
    return T.unique_visitors_bitmap(_behavior(spark, data_dir), size, bits, seed)


def unique_visitors_approx(spark: SparkSession, data_dir: str, size="1 hour", rsd: float = 0.01) -> DataFrame:
    return T.unique_visitors_approx(_behavior(spark, data_dir), size, rsd)
