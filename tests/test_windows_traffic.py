"""Windows, rankings and traffic operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.operators import traffic as T
from eventlens.operators.windows import window_aggregate, window_counts
from eventlens.sources.ingest import parse_access_log

H = dt.datetime(2026, 5, 4, 10, 0, 0)


def at(sec: float) -> dt.datetime:
    return H + dt.timedelta(seconds=sec)


def behavior_rows(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
    )


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("10 minutes", "5 seconds"), ("1 hour", "1 hour")])
@pytest.mark.parametrize("method", ["explode", "sweep"])
def test_pane_counts_equal_spark_window(spark, size, slide, method):
    rows = [(i, f"k{i % 3}" if i % 7 else None, at(i * 37.5 % 7200)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, key string, ts timestamp")
    ours = window_counts(df, ["key"], size, slide, method=method).select("window_end", "key", "cnt")
    ref = (
        df.groupBy(F.window("ts", size, slide).alias("w"), "key")
        .count()
        .select(F.col("w.end").alias("window_end"), "key", F.col("count").alias("cnt"))
    )
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, ref.collect()))


@pytest.mark.parametrize("method,block", [("explode", 4096), ("sweep", 4096), ("sweep", 7)])
def test_keyless_counts_equal_spark_window(spark, monkeypatch, method, block):
    import eventlens.operators.windows as W

    monkeypatch.setattr(W, "KEYLESS_BLOCK", block)
    rows = [(i, at(i * 13.0 % 5000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    ours = window_counts(df, [], "10 minutes", "5 seconds", method=method).select("window_end", "cnt")
    ref = df.groupBy(F.window("ts", "10 minutes", "5 seconds").alias("w")).count().select(
        F.col("w.end").alias("window_end"), F.col("count").alias("cnt")
    )
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, ref.collect()))


def test_one_view_lies_in_twelve_windows(spark):
    df = behavior_rows(spark, [(1, 1, 7, 1, "pv", H)])
    got = T.hot_items(df).collect()
    ends = sorted(r.window_end for r in got)
    assert len(ends) == 12
    assert ends[0] == H + dt.timedelta(minutes=5) and ends[-1] == H + dt.timedelta(hours=1)


def test_ties_go_to_smaller_item(spark):
    df = behavior_rows(spark, [(i, 1, item, 1, "pv", H) for i, item in enumerate([4, 3, 2, 1])])
    got = T.hot_items(df).collect()
    for end in {r.window_end for r in got}:
        ranked = sorted((r.rnk, r.item_id) for r in got if r.window_end == end)
        assert ranked == [(1, 1), (2, 2), (3, 3)]


def test_only_exact_pv_counts_and_redeliveries_count_once(spark):
    # made-up clickstream rows: a redelivered view (same seq) and dirty behaviors
    rows = [(1, 1, 5, 1, "pv", H), (1, 1, 5, 1, "pv", H), (2, 1, 5, 1, "PV", H), (3, 1, 5, 1, " pv", H),
            (4, 1, 5, None, "pv ", H), (5, 2, 5, None, "pv", H)]
    got = T.hot_items(behavior_rows(spark, rows)).collect()
    assert {r.cnt for r in got} == {2}


def test_page_views_and_unique_visitors(spark):
    rows = [(1, 1, 9, 1, "pv", at(0)), (2, 1, 9, 1, "pv", at(3599)), (3, 1, 9, 1, "pv", at(3600)),
            (4, 2, 9, 1, "pv", at(10))]
    df = behavior_rows(spark, rows)
    pv = {r.window_end: r.pv for r in T.page_views(df).collect()}
    uv = {r.window_end: r.uv for r in T.unique_visitors(df).collect()}
    first, second = H + dt.timedelta(hours=1), H + dt.timedelta(hours=2)
    assert pv == {first: 3, second: 1}
    assert uv == {first: 2, second: 1}


def test_bloom_bits(spark):
    from eventlens.functions.exprs import bloom_bit

    df = spark.createDataFrame([(1,), (12,), (543462,), (123456789012345,)], "u bigint")
    assert [r.b for r in df.select(bloom_bit("u").alias("b")).collect()] == [49, 3039, 398203944, 163230756]


def test_bitmap_never_exceeds_exact(spark):
    rows = [(i, 1000 + i * 7, 1, 1, "pv", at(i * 50)) for i in range(300)]
    df = behavior_rows(spark, rows)
    exact = {r.window_end: r.uv for r in T.unique_visitors(df).collect()}
    tiny = {r.window_end: r.uv for r in T.unique_visitors_bitmap(df, bits=64).collect()}
    full = {r.window_end: r.uv for r in T.unique_visitors_bitmap(df).collect()}
    assert set(tiny) == set(exact)
    assert all(tiny[k] <= exact[k] for k in exact)
    assert any(tiny[k] < exact[k] for k in exact)
    assert full == exact


def test_approx_visitors_within_bounds(spark, sf_mid):
    from eventlens.plans import traffic

    exact = {r.window_end: r.uv for r in traffic.unique_visitors(spark, sf_mid).collect()}
    approx = {r.window_end: r.uv for r in traffic.unique_visitors_approx(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    errs = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15 and sum(errs) / len(errs) <= 0.05


def test_window_average_true_and_truncated(spark):
    rows = [(1, 1, 3, 1, "pv", at(0)), (2, 1, 3, 1, "pv", at(1))]
    df = behavior_rows(spark, rows)
    base = H.replace(tzinfo=dt.timezone.utc).timestamp()
    got = T.window_average(df).collect()
    assert {r.avg_ts for r in got} == {base + 0.5}
    assert {r.avg_ts for r in T.window_average(df, truncate=True).collect()} == {base}


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("1 hour", "1 hour")])
def test_swept_sums_equal_merged_ones(spark, size, slide):
    rows = [(i, i - 100, f"k{i % 3}" if i % 7 else None, at(i * i * 1.5) if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, n bigint, key string, ts timestamp").withColumn("n", F.col("n").cast("decimal(38,0)"))
    swept = window_aggregate(df, ["key"], size, slide, partial={"total": F.sum("n")})
    partial = {"_c": F.count(F.lit(1)), "_n": F.sum("n")}
    merged = window_aggregate(df, ["key"], size, slide, partial=partial, merge={"cnt": F.sum("_c"), "total": F.sum("_n")})
    assert swept.dtypes == merged.dtypes
    assert Counter(map(tuple, swept.collect())) == Counter(map(tuple, merged.collect()))


def test_window_average_neither_groups_nor_shuffles_rows_per_window(spark):
    average = T.window_average(behavior_rows(spark, [(1, 1, 3, 1, "pv", at(0))]))
    plan = average._jdf.queryExecution().executedPlan().toString().splitlines()
    after = plan[: next(i for i, line in enumerate(plan) if "Generate explode(sequence" in line)]
    assert not [line for line in after if "Aggregate" in line or "Exchange" in line]


def test_access_log_parsing(spark):
    # made-up log lines: one good, the rest malformed in different ways
    lines = [
        (1, "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a"),
        (2, "192.0.2.1 - - 17/13/2015:10:05:03 +0000 GET /a"),
        (3, "192.0.2.1 - - 17/05/2015:25:05:03 +0000 GET /a"),
        (4, "192.0.2.1 -  - 17/05/2015:10:05:03 +0000 GET /a"),
        (5, "192.0.2.1 - - [17/05/2015:10:05:03 +0000] GET /a"),
        (6, ""),
        (7, "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET"),
        (8, "192.0.2.9 alice - 17/05/2015:10:05:04 +0000 POST /B?x=1 extra"),
    ]
    p = parse_access_log(spark.createDataFrame(lines, "line_no bigint, value string"))
    good = {r.line_no: tuple(r)[1:] for r in p.good.collect()}
    assert good == {
        1: ("192.0.2.1", "-", dt.datetime(2015, 5, 17, 10, 5, 3), "GET", "/a"),
        8: ("192.0.2.9", "alice", dt.datetime(2015, 5, 17, 10, 5, 4), "POST", "/B?x=1"),
    }
    assert sorted(r.line_no for r in p.bad.collect()) == [2, 3, 4, 5, 6, 7]


def test_reports_format(spark):
    ranked = spark.createDataFrame(
        [(H, 7, 5, 1), (H, 9, 2, 2)], "window_end timestamp, item_id bigint, cnt bigint, rnk int"
    )
    report = T.hot_items_report(ranked).collect()[0].report
    assert report == "时间：2026-05-04 09:59:59.999\nNo1:商品ID=7浏览量=5\nNo2:商品ID=9浏览量=2\n" + "=" * 40
