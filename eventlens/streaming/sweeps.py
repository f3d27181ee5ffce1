"""Counts per sliding window for streams whose windows overlap many times.

Events first meet in panes as long as the slide. Each closed pane then adds its count at the first window
that holds it and takes it away after the last, so the work grows with the panes and the rows that come out, not with
the number of windows a pane lies in.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros
from eventlens.session import ship_package


def closed_windows(panes: np.ndarray, counts: np.ndarray, ratio: int, done: int, closed: int) -> tuple[np.ndarray, np.ndarray]:
    """End indexes and counts of the windows after ``done`` up to ``closed`` that hold any of the ``panes``.

    Pane ``p`` lies in the windows ``p + 1`` to ``p + ratio``."""
    ends, where = np.unique(np.concatenate([panes + 1, panes + ratio + 1]), return_inverse=True)
    change = np.zeros(len(ends), "int64")
    np.add.at(change, where, np.concatenate([counts, -counts]))
    first = np.maximum(ends, done + 1)
    length = np.maximum(np.minimum(np.append(ends[1:], ends[-1:]), closed + 1) - first, 0)
    total = np.cumsum(change)
    length[total == 0] = 0
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first, length) + within, np.repeat(total, length)


class _Sweeper(StatefulProcessor):
    def __init__(self, keys: list[str], ratio: int, slide_ms: int):
        self.keys, self.ratio, self.slide_ms = keys, ratio, slide_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "panes binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        return self._sweep(key, pd.concat([pdf[["pane", "cnt"]] for pdf in rows]).to_numpy("int64"), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._sweep(key, np.empty((0, 2), "int64"), timerValues)

    def _sweep(self, key: tuple, new: np.ndarray, timerValues) -> Iterator[pd.DataFrame]:
        closed = max(timerValues.getCurrentWatermarkInMs(), 0) // self.slide_ms
        done, before = pickle.loads(self.open.get()[0]) if self.open.exists() else (None, new[:0])
        panes, counts = np.concatenate([before, new]).T
        ends, totals = closed_windows(panes, counts, self.ratio, panes.min() if done is None else done, closed)
        still = panes + self.ratio > closed
        for at in list(self.handle.listTimers()):
            self.handle.deleteTimer(at)
        if still.any():
            self.open.update((pickle.dumps((closed, np.stack([panes[still], counts[still]], 1))),))
            self.handle.registerTimer(int(max(closed, panes[still].min()) + 1) * self.slide_ms)
        else:
            self.open.clear()
        if len(ends):
            named = {k: pd.Series([v] * len(ends), dtype="object") for k, v in zip(self.keys, key)}
            yield pd.DataFrame({"end": ends * self.slide_ms * 1000, **named, "cnt": totals})


def sliding_counts(events: DataFrame, keys: list[str], size, slide, ts: str = "ts") -> DataFrame:
    """Events per sliding window and key, once the watermark reaches the window's end: ``window_end, *keys, cnt``.

    ``events`` must carry a watermark on ``ts``. The state of a key is its panes within one window's length. Needs
    the state store that :func:`eventlens.streaming.settling.rocksdb_state` chooses."""
    slide_ms = to_micros(slide) // 1000
    if to_micros(size) % to_micros(slide):
        raise ValueError("the slide must divide the window size")
    ship_package(events.sparkSession)
    panes = events.groupBy(F.window(ts, f"{slide_ms} milliseconds").alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    panes = panes.select(F.window_time("w").alias("at"), *keys, "cnt").withColumn("pane", floor_div(epoch_micros("at"), to_micros(slide)))
    kinds = ", ".join(f"`{k}` {events.schema[k].dataType.simpleString()}" for k in keys)
    found = panes.groupBy(*keys).transformWithStateInPandas(
        _Sweeper(keys, to_micros(size) // to_micros(slide), slide_ms), f"end bigint, {kinds}, cnt bigint", "append", "EventTime")
    return found.select(F.timestamp_micros("end").alias("window_end"), *keys, "cnt")
