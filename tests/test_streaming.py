"""Streaming jobs agree with their batch forms, across several micro-batches
and across a restart from the saved progress."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators import logins as L
from eventlens.plans import orders, streams, traffic, words
from eventlens.streaming import jobs as J
from eventlens.streaming.common import read_batches, read_latest, table_stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_table(spark, src: str, order_col: str, parts: int) -> str:
    """Copy a table into ``parts`` files, one per range of ``order_col``,
    written one after another so they arrive in order."""
    out = tempfile.mkdtemp(prefix="eventlens-stream-src-")
    df = spark.read.parquet(src)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{out}/tmp{i}")
        name = [f for f in os.listdir(f"{out}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{out}/tmp{i}/{name}", f"{out}/part-{i:03d}.parquet")
        time.sleep(0.05)
    return out


def test_hot_items_stream_equals_batch_for_closed_windows(spark, sf_small):
    got = rows(streams.hot_items_stream(spark, sf_small))
    max_ts = spark.read.parquet(f"{sf_small}/user_behavior.parquet").agg(F.max("ts")).first()[0]
    want = rows(traffic.hot_items(spark, sf_small).where(F.col("window_end") < F.lit(max_ts)))
    assert got == want


def test_word_count_stream_equals_batch_and_restart_adds_nothing(spark, sf_small):
    work = tempfile.mkdtemp(prefix="eventlens-wc-")
    first = rows(streams.word_count_stream(spark, sf_small, work=work))
    assert first == rows(words.word_count(spark, sf_small))
    again = rows(streams.word_count_stream(spark, sf_small, work=work))
    assert again == first


def test_login_stream_over_several_batches(spark, sf_small):
    src = split_table(spark, f"{sf_small}/login_log.parquet", "seq", 3)
    work = tempfile.mkdtemp(prefix="eventlens-login-")
    J.login_failures(table_stream(spark, src), f"{work}/out", f"{work}/ckpt", delay="1 day")
    got = rows(spark.read.parquet(f"{work}/out"))
    batch = L.failure_pairs(L.login_events(spark.read.parquet(src)))
    max_ts = spark.read.parquet(src).agg(F.max("ts")).first()[0]
    # Events within the delay of the end stay buffered: compare the settled part.
    cut = max_ts - dt.timedelta(days=1)
    want = rows(batch.where(F.col("last_ts") <= F.lit(cut)))
    assert Counter({k: v for k, v in got.items() if k[2] <= cut}) == want
    assert want and not any(v > 1 for v in got.values())


def _settled(events, horizon_s=900, timeout_s=900):
    by_order = {}
    for order_id, kind, ts in events:
        by_order.setdefault(order_id, []).append((ts, kind))
    out = {}
    for order_id, evs in by_order.items():
        first = min(t for t, _ in evs)
        seen = [(t, k) for t, k in evs if (t - first).total_seconds() <= horizon_s]
        c = min((t for t, k in seen if k == "create"), default=None)
        p = min((t for t, k in seen if k == "pay"), default=None)
        if c is None and p is None:
            continue
        if c is None:
            out[order_id] = "pay_without_create"
        elif p is None:
            out[order_id] = "timeout"
        else:
            out[order_id] = "paid_late" if (p - c).total_seconds() >= timeout_s else "paid"
    return out


def test_order_stream_settles_at_horizon(spark, sf_small):
    got = {r.order_id: r.status for r in streams.order_status_stream(spark, sf_small).collect()}
    log = spark.read.parquet(f"{sf_small}/order_log.parquet").collect()
    want = _settled([(r.order_id, r.event_type, r.ts) for r in log])
    max_ts = max(r.ts for r in log)

    # orders whose horizon ends after the last event are still open
    firsts = {}
    for r in log:
        firsts[r.order_id] = min(firsts.get(r.order_id, r.ts), r.ts)
    closed = {k: v for k, v in want.items() if firsts[k] + dt.timedelta(minutes=15) < max_ts}
    assert {k: v for k, v in got.items() if k in closed} == closed


def test_upsert_log_reads_newest_batch(spark):
    work = tempfile.mkdtemp(prefix="eventlens-upsert-")
    spark.createDataFrame([("a", 1), ("b", 1)], "word string, cnt bigint").write.parquet(f"{work}/_batch=0")
    spark.createDataFrame([("a", 3)], "word string, cnt bigint").write.parquet(f"{work}/_batch=1")
    assert rows(read_latest(spark, work, ["word"])) == Counter({("a", 3): 1, ("b", 1): 1})
    assert len(read_batches(spark, work).collect()) == 3


def _copy_parts(spark, parts_dir: str, names: list[str], dest: str) -> None:
    import shutil

    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(parts_dir, n), os.path.join(dest, n))
        time.sleep(0.05)


def test_restart_resumes_without_loss_or_repeats(spark, sf_small):
    parts = split_table(spark, f"{sf_small}/user_behavior.parquet", "seq", 3)
    names = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    # one run over all files
    whole = tempfile.mkdtemp(prefix="eventlens-whole-")
    J.hot_items(table_stream(spark, parts), f"{whole}/out", f"{whole}/ckpt")
    want = rows(read_batches(spark, f"{whole}/out"))
    # the same files arriving in two runs that share a checkpoint
    src = tempfile.mkdtemp(prefix="eventlens-arriving-")
    work = tempfile.mkdtemp(prefix="eventlens-restart-")
    schema = spark.read.parquet(parts).schema
    _copy_parts(spark, parts, names[:2], src)
    J.hot_items(table_stream(spark, src, schema), f"{work}/out", f"{work}/ckpt")
    _copy_parts(spark, parts, names[2:], src)
    J.hot_items(table_stream(spark, src, schema), f"{work}/out", f"{work}/ckpt")
    got = rows(read_batches(spark, f"{work}/out"))
    assert got == want and max(got.values()) == 1


def test_stateful_stream_on_rocksdb_state_store(spark, sf_small):
    from eventlens.session import DEFAULT_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, DEFAULT_CONF[key])
    try:
        got = rows(streams.login_fail_stream(spark, sf_small))
    finally:
        spark.conf.set(key, before)
    assert got == rows(orders.login_fail_pairs(spark, sf_small))


def test_hot_urls_stream_final_rankings_equal_batch(spark, sf_small):
    got = rows(streams.hot_urls_stream(spark, sf_small))
    want = rows(traffic.hot_urls(spark, sf_small))
    assert got == want


def test_ad_click_stream_equals_batch_for_closed_windows(spark, sf_small):
    from eventlens.plans import campaigns

    got = rows(streams.ad_clicks_by_province_stream(spark, sf_small))
    max_ts = spark.read.parquet(f"{sf_small}/ad_click_log.parquet").agg(F.max("ts")).first()[0]
    want = rows(campaigns.ad_clicks_by_province(spark, sf_small).where(F.col("window_end") < F.lit(max_ts)))
    assert got == want


def test_marketing_stream_equals_batch_for_closed_windows(spark, sf_small):
    from eventlens.plans import campaigns

    got = rows(streams.marketing_by_channel_stream(spark, sf_small))
    max_ts = spark.read.parquet(f"{sf_small}/marketing_events.parquet").agg(F.max("ts")).first()[0]
    assert got == rows(campaigns.marketing_by_channel(spark, sf_small).where(F.col("window_end") < F.lit(max_ts)))


def growing(spark, table: str, batches: list[list[tuple]], schema: str):
    """Yield a data folder after each batch of made-up rows has become a further file of ``table``."""
    folder = tempfile.mkdtemp(prefix="eventlens-growing-")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        time.sleep(0.05)
        yield folder


def test_events_at_one_time_count_though_they_arrive_apart(spark):
    at = dt.datetime(2026, 5, 4, 12, 1, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(hours=2)
    schema = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
    batches = [[(i, 1, 7, 1, "pv", at)] for i in range(4)] + [[(9, 1, 8, 1, "pv", later)]]
    *_, folder = growing(spark, "user_behavior", batches, schema)
    assert {(r.item_id, r.cnt) for r in streams.hot_items_stream(spark, folder).collect()} == {(7, 4)}
    clicks = [[(i, 1, 1, "north", "x", at)] for i in range(4)] + [[(9, 1, 1, "north", "x", later)]]
    *_, folder = growing(spark, "ad_click_log", clicks, "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp")
    assert {(r.province, r.cnt) for r in streams.ad_clicks_by_province_stream(spark, folder).collect()} == {("north", 4)}


SENDS = "topic string, partition int, offset bigint, key string, value string, ts timestamp, error string"


def test_messages_between_two_runs_are_read(spark, tmp_path):
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    batches = [[("a", 0, i, None, "v", now, None) for i in some] for some in (range(3), range(3, 6), range(6, 7))]
    seen = [
        sorted(r.offset for r in streams.read_topics(spark, folder, ["a"], "latest", work=str(tmp_path / "land")).collect())
        for folder in growing(spark, "send_log", batches, SENDS)
    ]
    assert seen == [[], [3, 4, 5], [3, 4, 5, 6]]


def test_a_group_that_starts_at_the_end_reads_what_comes_after(spark, tmp_path):
    from eventlens.plans.messages import resume_consumer_group

    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    batches = [[("a", 0, i, None, "v", now, None) for i in some] for some in (range(3), range(3, 6))]
    seen = []
    for folder in growing(spark, "send_log", batches, SENDS):
        commits = "seq bigint, group_id string, topic string, partition int, offset bigint, ts timestamp"
        spark.createDataFrame([], commits).write.mode("ignore").parquet(f"{folder}/offset_commits.parquet")
        seen.append(sorted(r.offset for r in resume_consumer_group(spark, folder, "g", reset="latest", target=str(tmp_path / "group")).collect()))
    assert seen == [[], [3, 4, 5]]
