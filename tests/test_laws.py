"""Laws the jobs must satisfy whatever the data: results do not depend on
how the input is partitioned or ordered, and related jobs agree."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators import ads as A
from eventlens.operators import logins as L
from eventlens.operators import marketing as M
from eventlens.operators import traffic as T
from eventlens.plans import campaigns, traffic


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_partitioning_and_order_change_nothing(spark, sf_small):
    ub = spark.read.parquet(f"{sf_small}/user_behavior.parquet")
    shuffled = ub.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    assert rows(T.hot_items(ub)) == rows(T.hot_items(shuffled))
    ll = spark.read.parquet(f"{sf_small}/login_log.parquet")
    ll2 = ll.unionByName(ll.limit(40)).repartition(5, F.rand(seed=9))
    assert rows(L.failure_pairs(L.login_events(ll), "1 hour")) == rows(L.failure_pairs(L.login_events(ll2), "1 hour"))


def test_channel_counts_sum_to_total(spark, sf_small):
    ev = spark.read.parquet(f"{sf_small}/marketing_events.parquet")
    by = M.marketing_by_channel(ev).groupBy("window_end").agg(F.sum("cnt").alias("s"))
    total = M.marketing_total(ev).select("window_end", F.col("cnt").alias("s"))
    assert rows(by) == rows(total)


def test_capped_counts_never_exceed_uncapped(spark, sf_small):
    clicks = A.clicks(spark.read.parquet(f"{sf_small}/ad_click_log.parquet"))
    full = {(r.window_end, r.province): r.cnt for r in A.clicks_by_province(clicks).collect()}
    capped = A.clicks_by_province(A.cap_clicks(clicks, cap=1)).collect()
    assert capped and all(r.cnt <= full[(r.window_end, r.province)] for r in capped)


def test_visitor_laws(spark, sf_small):
    pv = {r.window_end: r.pv for r in traffic.page_views(spark, sf_small).collect()}
    uv = {r.window_end: r.uv for r in traffic.unique_visitors(spark, sf_small).collect()}
    bm = {r.window_end: r.uv for r in traffic.unique_visitors_bitmap(spark, sf_small).collect()}
    assert set(pv) == set(uv) == set(bm)
    assert all(1 <= uv[k] <= pv[k] and bm[k] <= uv[k] for k in pv)
    views = spark.read.parquet(f"{sf_small}/user_behavior.parquet").where("behavior = 'pv'")
    assert sum(pv.values()) == views.select("seq").distinct().count()


def test_blacklist_groups_are_the_refused_groups(spark, sf_small):
    warned = {(r.user_id, r.ad_id, r.day) for r in campaigns.ad_click_blacklist(spark, sf_small, cap=1).collect()}
    clicks = A.clicks(spark.read.parquet(f"{sf_small}/ad_click_log.parquet"))
    per_group = clicks.groupBy("user_id", "ad_id", F.to_date("ts").alias("day")).count().where("count > 1")
    assert warned == {(r.user_id, r.ad_id, r.day) for r in per_group.collect()}
