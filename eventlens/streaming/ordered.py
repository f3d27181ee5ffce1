"""Order-sensitive detectors on streams.

Rows reach a stateful function unsorted and spread over micro-batches. The
processor here keeps, per key, a small buffer of events that the watermark
has not yet passed; once it has, the buffered events are released in
``(ts, tie)`` order into a :class:`Detector`, together with the detector's
own event-time timers, merged into that order (events first at equal
times). Events older than what was already released are late and dropped;
a redelivered event (same tie-breaker at the same time) is dropped too, and
so is any event already behind the watermark when it arrives.

Runs as ``applyInPandasWithState`` with event-time timeouts. Keys share
buckets, as a call for every single key would take far longer than its few
events. A bucket's state is one pickled dictionary, so any detector can carry
what it needs.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "keys binary"
#: Groups of keys that are handled together.
BUCKETS = 1024


class Detector:
    """Per-key logic fed with events in order. Times are epoch milliseconds."""

    #: Output columns (after the key columns supplied by the detector itself).
    columns: list[str] = []

    def initial(self) -> dict:
        return {}

    def on_event(self, state: dict, key: tuple, ev: dict) -> list[tuple]:
        raise NotImplementedError

    def next_timer(self, state: dict) -> int | None:
        """The earliest pending timer, if any."""
        return None

    def on_timer(self, state: dict, key: tuple, at: int) -> list[tuple]:
        """Fire the pending timer at ``at``."""
        return []

    def idle_done(self, state: dict, watermark: int) -> bool:
        """Whether the key's state may be dropped (nothing pending)."""
        return False


def ordered_process(
    df: DataFrame,
    keys: list[str],
    ts_ms: str,
    tie: str,
    value_cols: list[str],
    detector: Detector,
    out_schema: str,
    idle_ms: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Apply ``detector`` per key in event-time order, as far as the
    watermark allows. ``df`` must carry a watermark; ``ts_ms`` is the event
    time in epoch milliseconds and ``tie`` a unique BIGINT tie-breaker.
    ``idle_ms`` drops the state of keys idle that long in event time. The
    events and states of one of the ``buckets`` must fit into a task's memory;
    their number stays the same for as long as a checkpoint is used."""
    cols = [ts_ms, tie, *value_cols]
    out_cols = [f.split()[0] for f in out_schema.split(",")]

    def step(key: tuple, held: tuple | None, new: list[tuple], wm: int, out: list[tuple]) -> tuple | None:
        """Take a key's new events; returns what to keep of it, the time to look again first."""
        _, buffer, det, rel_ts, rel_tie, last_seen = held or (None, [], detector.initial(), None, None, None)
        seen = {(int(ev[0]), int(ev[1])): ev for ev in buffer}  # without redeliveries
        for ev in new:
            at = int(ev[0]), int(ev[1])
            if at[0] < wm or (rel_ts is not None and at <= (rel_ts, rel_tie)):
                continue
            seen[at] = ev
            last_seen = at[0] if last_seen is None else max(last_seen, at[0])
        buffer = []
        for at in sorted(seen):
            if at[0] > wm:
                buffer.append(seen[at])
                continue
            timer = detector.next_timer(det)
            while timer is not None and timer < at[0]:
                out.extend(detector.on_timer(det, key, timer))
                timer = detector.next_timer(det)
            out.extend(detector.on_event(det, key, dict(zip(cols, seen[at]))))
            rel_ts, rel_tie = at
        timer = detector.next_timer(det)
        while timer is not None and timer < wm:
            out.extend(detector.on_timer(det, key, timer))
            timer = detector.next_timer(det)
        pending = [int(buffer[0][0])] if buffer else []
        if timer is not None:
            pending.append(timer)
        if not pending and idle_ms is not None and last_seen is not None:
            if wm - last_seen > idle_ms or detector.idle_done(det, wm):
                return None
            pending.append(last_seen + idle_ms)
        return min(pending, default=None), buffer, det, rel_ts, rel_tie, last_seen

    def func(_: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = pickle.loads(state.get[0]) if state.exists else {}
        wm = state.getCurrentWatermarkMs()
        new = defaultdict(list)
        if not state.hasTimedOut:
            for pdf in pdfs:
                for key, *ev in zip(pdf["_key"], *(pdf[c].tolist() for c in cols)):
                    new[tuple(key[k] for k in keys)].append(tuple(ev))
        due = [key for key, kept in held.items() if key not in new and kept[0] is not None and kept[0] <= wm]
        out: list[tuple] = []
        for key in [*new, *due]:
            kept = step(key, held.pop(key, None), new.get(key, []), wm, out)
            if kept is not None:
                held[key] = kept
        if held:
            state.update((pickle.dumps(held),))
            pending = [kept[0] for kept in held.values() if kept[0] is not None]
            if pending:
                state.setTimeoutTimestamp(max(min(pending), wm + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame.from_records(out, columns=out_cols)

    ship_package(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    rows = df.withColumn("_key", F.struct(*keys)).withColumn("_bucket", bucket)
    return rows.groupBy("_bucket").applyInPandasWithState(
        func, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
