"""Jobs that write: what their tables and topics hold afterwards, also after a crash or a second run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from eventlens.operators import messaging as MS
from eventlens.sources import stores
from eventlens.streaming.detectors import OrderSettlement


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_an_unfinished_version_is_ignored(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stores.current(spark, path) is None
    stores.replace(spark.createDataFrame([("a", 1), (None, 2)], "k string, v int"), path)
    # What a job leaves that stopped before its version was complete.
    half = spark.createDataFrame([("a", 9)], "k string, v int").write
    half.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v00000002")
    assert rows(stores.current(spark, path)) == {("a", 1): 1, (None, 2): 1}
    stores.upsert(spark.createDataFrame([(None, 3), ("b", 4)], "k string, v int"), path, ["k"])
    assert rows(stores.current(spark, path)) == {("a", 1): 1, (None, 3): 1, ("b", 4): 1}


def test_replayed_lines_keep_their_order(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("value")).repartition(7)
    sent = MS.replay_in_order(lines, "t", 4).collect()
    parts = [[int(r.value) for r in sent if r.partition == p] for p in range(4)]
    assert sum(parts, []) == list(range(1000)) and all(parts)


def test_a_settled_order_stays_settled():
    order = OrderSettlement()
    state = order.initial()
    order.on_event(state, (1,), {"ts_ms": 0, "event_type": "create"})
    assert order.on_timer(state, (1,), order.next_timer(state)) == [(1, 0, None, "timeout")]
    year = int(dt.timedelta(days=365).total_seconds() * 1000)
    assert not order.idle_done(state, year)
    assert order.on_event(state, (1,), {"ts_ms": year, "event_type": "pay"}) == [] and order.next_timer(state) is None
