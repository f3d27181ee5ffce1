"""Rules that wait for the watermark: the same rows as their batch forms, however the events are cut into micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import logins, orders
from eventlens.plans import streams
from eventlens.streaming import jobs as J
from eventlens.streaming.common import read_batches, run, table_stream
from eventlens.streaming.settling import bursts, followed_by, rocksdb_state, settled
from eventlens.streaming.sweeps import closed_windows
from tests.test_streaming import _copy_parts, rows, split_table


def in_steps(rule, events, rng):
    """The rule's rows when sorted events come in random steps, each followed by a watermark at its last event."""
    out, kept, i = [], [], 0
    while i < len(events):
        j = i + rng.randrange(1, 5)
        new, kept = kept + events[i:j], None
        watermark = min(new[-1][0], events[j][0] - 1) if j < len(events) else 10**9
        found, kept, next_time = rule(sorted(new), watermark)
        assert (next_time is None) == (not kept) and (next_time is None or next_time > watermark)
        out += found
        i = j
    return sorted(out, key=str)


@pytest.mark.parametrize("rule", [followed_by("a", "b", 5), bursts("a", 3, 2)])
def test_steps_do_not_change_what_a_rule_finds(rule):
    rng = random.Random(5)
    for _ in range(2000):
        events = sorted((rng.randrange(30), seq, rng.choice("aab")) for seq in range(rng.randrange(12)))
        rows_at_once, kept, _ = rule(events, 10**9)
        assert not kept and in_steps(rule, events, rng) == sorted(rows_at_once, key=str)


def test_rules_on_worked_examples():
    assert bursts("fail", 2, 2)([(0, 1, "fail"), (1, 2, "fail"), (2, 3, "fail"), (4, 4, "fail")], 99)[0] == [(0, 2, 3)]
    assert bursts("fail", 2, 2)([(0, 1, "fail"), (1, 2, "fail"), (2, 3, "success")], 99)[0] == []
    match = followed_by("create", "pay", 900)
    assert match([(0, 1, "create"), (899, 2, "pay")], 899) == ([(1, 0, 899)], [], None)
    assert match([(0, 1, "create"), (900, 2, "pay")], 900)[0] == [(1, 0, None)]
    assert match([(0, 1, "pay"), (1, 2, "create")], 900) == ([], [(1, 2, "create")], 901)


def without_late(spark, src: str, key: str, delay: dt.timedelta) -> tuple[set, dt.datetime]:
    """Keys none of whose events is late, and the watermark at the end."""
    top, late = None, set()
    for r in spark.read.parquet(src).orderBy("seq").select(key, "ts").collect():
        if top and r.ts < top - delay:
            late.add(r[0])
        top = max(top or r.ts, r.ts)
    return late, top - delay


def over_a_restart(spark, src: str, work: str, start) -> None:
    """Run a job on two of four files, then again with the others there too, then once more with nothing new."""
    names = [f"part-{i:03d}.parquet" for i in range(4)]
    arriving, schema = tempfile.mkdtemp(prefix="eventlens-arriving-"), spark.read.parquet(src).schema
    for some in (names[:2], names[2:], []):
        _copy_parts(spark, src, some, arriving)
        start(table_stream(spark, arriving, schema))


def test_order_timeouts_equal_the_pattern(spark, sf_small):
    src = split_table(spark, f"{sf_small}/order_log.parquet", "seq", 4)
    w = tempfile.mkdtemp(prefix="eventlens-timeouts-")
    over_a_restart(spark, src, w, lambda events: J.order_timeouts(events, f"{w}/matched", f"{w}/timeouts", f"{w}/checkpoint"))
    got = rows(read_batches(spark, f"{w}/matched").unionByName(read_batches(spark, f"{w}/timeouts")))
    late, end = without_late(spark, src, "order_id", dt.timedelta(0))
    want = Counter()
    for r in orders.timeout_pattern(orders.order_events(spark.read.parquet(src))).collect():
        if r.order_id not in late and (r.pay_ts or r.create_ts + dt.timedelta(minutes=15)) < end:
            want[tuple(r)] += 1
    assert len(want) > 100 and {r.status for r in read_batches(spark, f"{w}/matched").select("status").distinct().collect()} == {"matched"}
    assert not want - got and max(Counter(r[1] for r in got.elements()).values()) == 1
    assert all(r[0] in late or r in want for r in got)


def test_login_bursts_equal_the_batch(spark, sf_small):
    src = split_table(spark, f"{sf_small}/login_log.parquet", "seq", 4)
    w = tempfile.mkdtemp(prefix="eventlens-bursts-")
    over_a_restart(spark, src, w, lambda events: J.login_bursts(events, f"{w}/out", f"{w}/checkpoint"))
    got = rows(spark.read.parquet(f"{w}/out"))
    late, end = without_late(spark, src, "user_id", dt.timedelta(seconds=5))
    batch = defaultdict(int)
    for r in logins.failure_bursts(logins.login_events(spark.read.parquet(src))).collect():
        if r.user_id not in late and r.first_ts + dt.timedelta(seconds=2) < end:
            batch[tuple(r)] += 1
    want = Counter(batch)
    assert len(want) > 10 and not want - got and max(got.values()) == 1
    assert all(r[0] in late or r in want for r in got)


def test_small_files_share_micro_batches(spark, tmp_path):
    """Orders are made up for the test."""
    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    for part in range(4):
        made = [(2 * part + i, part, kind, at + dt.timedelta(minutes=2 * part + i)) for i, kind in enumerate(("create", "pay"))]
        spark.createDataFrame(made, "seq bigint, order_id bigint, event_type string, ts timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_log.parquet")
    got = streams.order_timeout_stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert {(r.order_id, r.status) for r in got.collect()} >= {(part, "matched") for part in range(3)}
    assert len([f for f in os.listdir(tmp_path / "work/checkpoint/commits") if f.isdigit()]) <= 2


def test_keys_share_buckets(spark, tmp_path):
    """Events are made up for the test."""
    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    schema = "seq bigint, user_id bigint, ip string, event_type string, ts timestamp"
    for part in range(4):
        made = [(100 * part + 2 * u + i, u or None, "x", "fail", at + dt.timedelta(minutes=part, seconds=i)) for u in range(20) for i in (0, 1)]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/login_log.parquet")
    got = streams.login_fail_bursts_stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert Counter(r.user_id for r in got.collect()) == {u or None: 3 for u in range(20)}
    events = table_stream(spark, f"{tmp_path}/login_log.parquet")
    few = settled(events, "user_id", "event_type", bursts("fail", 2_000_000, 2), "user_id bigint, a bigint, b bigint, n bigint", buckets=2)
    with rocksdb_state(spark):
        run(few.writeStream.format("parquet").option("path", str(tmp_path / "few")), str(tmp_path / "few-checkpoint"))
    assert spark.read.parquet(str(tmp_path / "few")).count() == 60


def test_detectors_handle_many_keys_in_a_bucket(spark, tmp_path):
    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    schema = "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp"
    clicks = [(10 * u + i, u or None, 7, "north", "x", at + dt.timedelta(seconds=i)) for u in range(30) for i in range(3 + u % 2)]
    spark.createDataFrame([*clicks, (999, 99, 7, "north", "x", at + dt.timedelta(hours=1))], schema).write.parquet(f"{tmp_path}/ad_click_log.parquet")
    warned = streams.ad_blacklist_stream(spark, str(tmp_path), str(tmp_path / "work"), cap=3).collect()
    assert Counter((r.user_id, r.seq, r.day) for r in warned) == {(u, 10 * u + 3, at.date()): 1 for u in range(1, 30, 2)}


def test_swept_windows_equal_counted_ones():
    rng = np.random.default_rng(3)
    for _ in range(300):
        panes, counts, ratio = rng.integers(0, 40, 6), rng.integers(1, 5, 6), int(rng.integers(1, 9))
        done, closed = sorted(rng.integers(0, 50, 2))
        ends, totals = closed_windows(panes, counts, ratio, done, closed)
        want = {j: n for j in range(done + 1, closed + 1) if (n := counts[(panes < j) & (panes >= j - ratio)].sum())}
        assert dict(zip(ends.tolist(), totals.tolist())) == want and len(ends) == len(want)


def test_marketing_windows_without_a_channel(spark, tmp_path):
    """Events are made up for the test."""
    at = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
    made = [("a", "CLICK", None, at), ("b", "CLICK", None, at + dt.timedelta(minutes=30)), ("c", "CLICK", "web", at + dt.timedelta(hours=3))]
    spark.createDataFrame(made, "user_id string, behavior string, channel string, ts timestamp").write.parquet(f"{tmp_path}/marketing_events.parquet")
    got = streams.marketing_by_channel_stream(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert {r.window_end - r.window_start for r in got} == {dt.timedelta(hours=1)} and len({r.window_end for r in got}) == len(got)
    assert Counter((r.channel, r.behavior, r.cnt) for r in got) == {(None, "CLICK", 1): 360, (None, "CLICK", 2): 180}
