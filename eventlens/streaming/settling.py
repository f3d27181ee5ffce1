"""Per-key rules on streams that wait for the watermark before they decide.

Keys share buckets, as a call for every single key would take far longer than its few events. A bucket keeps
the events that are not yet settled as a list state, one row an event, and one event-time timer
for the moment when something can be settled next. Whenever events arrive or the
timer fires, a *rule* looks at the events of each key in order and says which rows come out, which
events still matter and when to look again. An event that changes that moment moves the timer. A key
with nothing left to settle has no state at all.

A rule is a plain function ``(events, watermark) -> (rows, kept, next_time)`` on events
``(ts, seq, kind)``; times are epoch microseconds, and ``next_time`` is null when nothing waits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlens.functions.exprs import epoch_micros
from eventlens.session import ship_package
from eventlens.streaming.common import lag

Event = tuple[int, int, str]
Rule = Callable[[list[Event], int], tuple[list[tuple], list[Event], int | None]]

#: Groups of keys that a stream's stateful function handles together.
BUCKETS = 1024
#: The bucket of events without a key, which belong together.
NULLS = -1

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Settler(StatefulProcessor):
    def __init__(self, rule: Rule, columns: list[str]):
        self.rule, self.columns = rule, columns

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "key bigint, ts bigint, seq bigint, kind string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        new = {e for pdf in rows for e in zip(*(pdf[c].tolist() for c in ("key", "ts", "seq", "kind"))) if e[1] > watermark}
        return self._settle(key, new, watermark)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._settle(key, set(), timerValues.getCurrentWatermarkInMs() * 1000)

    def _settle(self, bucket, new: set[tuple], watermark: int) -> Iterator[pd.DataFrame]:
        before = {tuple(e) for e in self.waiting.get()}
        out, waiting, times = [], [], []
        for key, events in groupby(sorted(before | new), itemgetter(0)):
            rows, kept, next_time = self.rule([e[1:] for e in events], watermark)
            out += [(None if bucket[0] == NULLS else key, *row) for row in rows]
            waiting += [(key, *e) for e in kept]
            if next_time is not None:
                times.append(next_time)
        if len(waiting) != len(before) or set(waiting) != before:
            self.waiting.put(waiting) if waiting else self.waiting.clear()
        for at in list(self.handle.listTimers()):
            self.handle.deleteTimer(at)
        if times:
            self.handle.registerTimer(max(-(-min(times) // 1000), watermark // 1000 + 1))
        if out:
            yield pd.DataFrame(out, columns=self.columns)


def settled(events: DataFrame, key: str, kind: str, rule: Rule, schema: str, delay="0 seconds", buckets: int = BUCKETS) -> DataFrame:
    """Apply ``rule`` to the events of each ``key``, given as ``ts``, ``seq`` and the text column ``kind``.

    An event is late, and ignored, if it is more than ``delay`` behind the largest ``ts`` seen before its
    micro-batch; rows with the same ``ts``, ``seq`` and ``kind`` are one event. The rule's rows come out behind the
    key, a bigint, as columns of ``schema``. The events of one of the ``buckets`` must fit into a task's memory; their number stays
    the same for as long as a checkpoint is used. Needs the state store that :func:`rocksdb_state` chooses.
    """
    ship_package(events.sparkSession)
    timed = events.withWatermark("ts", lag(delay)).select(
        F.when(F.col(key).isNull(), NULLS).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int").alias("bucket"),
        F.coalesce(key, F.lit(0)).alias("key"), F.col("ts").alias("at"), epoch_micros("ts").alias("ts"),
        "seq", F.col(kind).alias("kind"))
    columns = [field.split()[0] for field in schema.split(",")]
    return timed.groupBy("bucket").transformWithStateInPandas(_Settler(rule, columns), schema, "append", "EventTime")


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started within keep their state in RocksDB, which lists and timers need."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def followed_by(first: str, second: str, within_us: int) -> Rule:
    """Each ``first`` event with the next ``second`` one after it: rows ``(seq, ts, second's ts)``.

    The last is null if none comes less than ``within_us`` later. A match is settled once the watermark
    reaches the second event, any other once it reaches the end of the time allowed.
    """

    def rule(events, watermark):
        rows, kept, times, then = [], [], [], None
        for event in reversed(events):
            ts, seq, kind = event
            if kind == second:
                then = ts
                if ts > watermark:  # an earlier first event can still arrive
                    kept.append(event)
            elif kind == first:
                found = then if then is not None and then < ts + within_us else None
                at = ts + within_us if found is None else found
                if at <= watermark:
                    rows.append((seq, ts, found))
                else:
                    kept.append(event)
                    times.append(at)
        return rows[::-1], kept[::-1], min(times, default=min((e[0] for e in kept), default=None))

    return rule


def bursts(kind: str, within_us: int, min_count: int) -> Rule:
    """Periods of ``within_us`` opened by a ``kind`` event that gather ``min_count`` of them: rows ``(first ts, last ts, count)``.

    Any other event inside a period discards it. A period is settled once the watermark reaches its end.
    """

    def rule(events, watermark):
        rows, i = [], 0
        while i < len(events):
            start = events[i][0]
            if events[i][2] != kind:
                if start > watermark:
                    return rows, events[i:], start
                i += 1
                continue
            end = start + within_us
            if end > watermark:
                return rows, events[i:], end
            j = i
            while j < len(events) and events[j][0] <= end and events[j][2] == kind:
                j += 1
            if j < len(events) and events[j][0] <= end:
                j += 1  # the event that discards the period takes part in no other
            elif j - i >= min_count:
                rows.append((start, events[j - 1][0], j - i))
            i = j
        return rows, [], None

    return rule
