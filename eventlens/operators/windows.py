"""Epoch-aligned tumbling and sliding windows, computed from panes.

``F.window`` copies each row once per window that holds it: 720 copies for a
one-hour window sliding by five seconds. These operators first aggregate per
*pane* (a slide-long bucket) and key, which is a partial, map-side-combined
aggregate whose size is bounded by ``time span / slide x keys`` no matter
how many rows arrive, and only then spread the panes over windows:

* small size/slide ratios (up to 8) explode each pane into the
  windows holding it and merge;
* large ratios use a sweep: every pane adds its count at the first window
  holding it and removes it after the last, a running sum per key gives the
  count of each window where it changes, and each constant stretch is
  expanded into its windows. Work is proportional to panes plus output rows,
  not to panes x ratio.

A window ``j`` (its *end index*) covers ``[(j - r) * slide + offset,
j * slide + offset)`` where ``r = size / slide``; pane ``p`` lies in windows
``p + 1 .. p + r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros

#: Above this size/slide ratio the sweep replaces the explode.
SWEEP_MIN_RATIO = 8
#: Panes per time block when a key-less sweep is split into blocks.
KEYLESS_BLOCK = 4096


def _ratio(size_us: int, slide_us: int) -> int:
    if slide_us <= 0 or size_us <= 0:
        raise ValueError("size and slide must be positive")
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    return size_us // slide_us


def pane_index(ts: str | Column, slide_us: int, offset_us: int = 0) -> Column:
    """Index of the slide-long pane holding ``ts`` (epoch-aligned, shifted by offset)."""
    return floor_div(epoch_micros(ts) - F.lit(offset_us), slide_us)


def _bounds(end_idx: Column, size_us: int, slide_us: int, offset_us: int):
    end_us = end_idx * F.lit(slide_us) + F.lit(offset_us)
    return (
        F.timestamp_micros(end_us - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(end_us).alias("window_end"),
    )


def window_counts(
    df: DataFrame,
    keys: list[str],
    size,
    slide=None,
    offset=0,
    ts: str = "ts",
    count_col: str = "cnt",
    method: str = "auto",
) -> DataFrame:
    """Number of rows per window and key, for windows holding at least one row.

    Returns ``window_start, window_end, *keys, cnt``. ``slide`` defaults to
    ``size`` (tumbling windows). ``method`` is ``"auto"``, ``"explode"`` or
    ``"sweep"``; all give the same rows.
    """
    size_us = to_micros(size)
    slide_us = to_micros(slide) if slide is not None else size_us
    offset_us = to_micros(offset)
    r = _ratio(size_us, slide_us)
    panes = (
        df.select(*keys, pane_index(ts, slide_us, offset_us).alias("_pane"))
        .groupBy(*keys, "_pane")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    if method == "auto":
        method = "sweep" if r > SWEEP_MIN_RATIO else "explode"
    if not keys and method == "sweep":
        # Without keys one sweep would run in a single task. Cut the time
        # line into blocks of panes, sweep each block on its own (its windows
        # reach at most ``r`` panes past the block) and add overlapping ends.
        blocks = panes.withColumn("_block", floor_div(F.col("_pane"), KEYLESS_BLOCK))
        part = _sweep(blocks, ["_block"], r, count_col)
        counted = part.groupBy("_end").agg(F.sum(count_col).cast("bigint").alias(count_col))
        return counted.select(*_bounds(F.col("_end"), size_us, slide_us, offset_us), count_col)
    if method == "explode" or r == 1:
        counted = (
            panes.select(
                *keys,
                F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + r)).alias("_end"),
                "_c",
            )
            .groupBy(*keys, "_end")
            .agg(F.sum("_c").alias(count_col))
        )
    elif method == "sweep":
        counted = _sweep(panes, keys, r, count_col)
    else:
        raise ValueError(f"unknown method {method!r}")
    return counted.select(*_bounds(F.col("_end"), size_us, slide_us, offset_us), *keys, count_col)


def _sweep(panes: DataFrame, keys: list[str], r: int, count_col: str) -> DataFrame:
    starts = panes.select(*keys, (F.col("_pane") + 1).alias("_j"), F.col("_c").alias("_d"))
    stops = panes.select(*keys, (F.col("_pane") + r + 1).alias("_j"), (-F.col("_c")).alias("_d"))
    deltas = starts.unionByName(stops).groupBy(*keys, "_j").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_j")
    running = deltas.select(
        *keys,
        "_j",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(count_col),
        F.lead("_j").over(w).alias("_next"),
    )
    return running.where(F.col(count_col) > 0).select(
        *keys,
        F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias("_end"),
        F.col(count_col).cast("bigint").alias(count_col),
    )


def _sweep_sums(panes: DataFrame, keys: list[str], r: int, sums: list[str]) -> DataFrame:
    """Each sum, ``cnt`` among them, over the panes of every window that has rows."""
    enters = F.struct((F.col("_pane") + 1).alias("_j"), *sums)
    leaves = F.struct((F.col("_pane") + r + 1).alias("_j"), *[(-F.col(c)).alias(c) for c in sums])
    # Panes are shuffled before each becomes two changes.
    changes = panes.repartition(*keys).select(*keys, F.inline(F.array(enters, leaves)))
    w = Window.partitionBy(*keys).orderBy("_j")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(*keys, "_j", *[F.sum(c).over(upto).alias(c) for c in sums], F.lead("_j").over(w).alias("_next"))
    # Of several changes at one place, only the last has a later one next to it.
    steady = running.where((F.col("cnt") > 0) & (F.col("_next") > F.col("_j")))
    return steady.select(*keys, *sums, F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias("_end"))


def window_aggregate(
    df: DataFrame,
    keys: list[str],
    size,
    slide=None,
    offset=0,
    ts: str = "ts",
    partial: dict[str, Column] | None = None,
    merge: dict[str, Column] | None = None,
) -> DataFrame:
    """General mergeable aggregate per window and key, via panes.

    ``partial`` maps pane-level column names to aggregate expressions over the
    input rows; ``merge`` maps output names to aggregates over those pane-level
    columns (for example ``min`` of pane minima, ``sum`` of pane sums).
    Returns ``window_start, window_end, *keys, *merge``.

    Without ``merge`` all of ``partial`` are exact sums, of whole numbers or decimals
    without nulls. These are swept, not copied into every window that holds them.
    Returns ``window_start, window_end, *keys, cnt, *partial`` with the number of rows.
    """
    size_us = to_micros(size)
    slide_us = to_micros(slide) if slide is not None else size_us
    offset_us = to_micros(offset)
    r = _ratio(size_us, slide_us)
    partial = partial or {}
    if merge is None:
        partial = {"cnt": F.count(F.lit(1)), **partial}
    panes = (
        df.withColumn("_pane", pane_index(ts, slide_us, offset_us))
        .groupBy(*keys, "_pane")
        .agg(*[e.alias(n) for n, e in partial.items()])
    )
    if merge is None:
        swept = _sweep_sums(panes.where(F.col("_pane").isNotNull()), keys, r, [*partial])
        return swept.select(*_bounds(F.col("_end"), size_us, slide_us, offset_us), *keys, *partial)
    spread = panes.select(
        *keys,
        F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + r)).alias("_end"),
        *partial.keys(),
    )
    merged = spread.groupBy(*keys, "_end").agg(*[e.alias(n) for n, e in merge.items()])
    return merged.select(*_bounds(F.col("_end"), size_us, slide_us, offset_us), *keys, *merge.keys())
