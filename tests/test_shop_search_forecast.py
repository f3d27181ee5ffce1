"""The clean clickstream table, recommendations, post search and temperature forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random
from eventlens.operators.clickstream import clean_events
from eventlens.operators.search import search, word_index
from eventlens.plans.traffic import clickstream_load

EVENT = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_missing_categories_come_from_items_that_agree(spark):
    rows = [
        (1, 1, 10, 5, " PV", START), (2, 1, 10, None, "buy\t", START), (2, 1, 10, None, "buy\t", START),
        (3, 1, 20, None, "fav", START), (4, 1, 20, 7, "", START),  # the category of a rejected event counts
        (5, 1, 30, 1, "pv", START), (6, 1, 30, 2, "pv", START), (7, 1, 30, None, "cart", START), (8, 1, 40, None, None, START),
    ]
    parsed = clean_events(spark.createDataFrame(rows, EVENT))
    got = {r.seq: (r.category_id, r.behavior) for r in parsed.good.collect()}
    assert got == {1: (5, "pv"), 2: (5, "buy"), 3: (7, "fav"), 5: (1, "pv"), 6: (2, "pv"), 7: (None, "cart")}
    assert sorted((r.seq, r.behavior) for r in parsed.bad.collect()) == [(4, ""), (8, None)]


def test_loading_again_adds_nothing(spark, sf_small, tmp_path):
    target = str(tmp_path / "clicks")
    once = sorted(clickstream_load(spark, sf_small, target).collect())
    assert sorted(clickstream_load(spark, sf_small, target).collect()) == once
    rejected = spark.read.parquet(f"{target}/quarantine").count()
    seqs = spark.read.parquet(f"{sf_small}/user_behavior.parquet").select("seq").distinct().count()
    assert len(once) + rejected == seqs


def test_search_scores_by_hand(spark):
    posts = [("b", "Red red\tfox"), ("a", "a red fox."), ("c", ""), ("d", "blue\nFOX red fox"), ("e", "RED")]
    index = word_index(spark.createDataFrame(posts, "post_key string, content string"))
    found = search(index, ["fox FOX", "nothing", "", "red"], 3).collect()

    def score(holders: int, times: int, length: int) -> float:
        mean = 11 / 5
        return round(math.log(1 + (5 - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean)), 9)

    assert [(r.post_key, r.score, r.rnk) for r in found if r.search == "fox FOX"] == [("d", score(2, 2, 4), 1), ("b", score(2, 1, 3), 2)]
    assert [(r.post_key, r.rnk) for r in found if r.search == "red"] == [("e", 1), ("b", 2), ("a", 3)]
    assert {r.search for r in found} == {"fox FOX", "red"}
