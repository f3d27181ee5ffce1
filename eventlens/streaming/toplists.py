"""The most frequent keys of each sliding window, for streams with very many keys.

Each micro-batch adds its events to the counts of panes, which are as long as the slide. Counts live in a folder of their own
for every batch, and the next batch goes on from there. A batch ranks the windows that it closes. For that, the panes of
neighbouring windows meet in one task, which moves a running count from window to window. So no count is copied into
every window that holds it, and only the best keys of a window leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros
from eventlens.operators.ranking import top_n
from eventlens.session import ship_package
from eventlens.streaming.common import BATCH_COL, write_batch

#: Parts into which the keys of neighbouring windows are dealt. Each part ranks its own keys first.
PARTS = 8
#: Earlier than any event, in microseconds.
_NEVER = -(1 << 60)


def best_of_windows(panes: np.ndarray, keys: np.ndarray, counts: np.ndarray, windows: range, ratio: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window, key and count of the ``n`` largest counts in each of ``windows``; ties go to smaller keys.

    Keys are numbered from 0 and occur once a pane. Window ``j`` holds the panes ``j - ratio`` to ``j - 1``."""
    order = np.argsort(panes, kind="stable")
    panes, keys, counts = panes[order], keys[order], counts[order]
    total = np.zeros(keys.max(initial=-1) + 1, np.int64)
    found, start, end = [], 0, 0
    for window in windows:
        first, last = np.searchsorted(panes, (window - ratio, window))
        np.add.at(total, keys[end:last], counts[end:last])
        np.subtract.at(total, keys[start:first], counts[start:first])
        start, end = first, last
        least = max(1, np.partition(total, -n)[-n]) if len(total) > n else 1
        best = np.concatenate((np.flatnonzero(total > least), np.flatnonzero(total == least)[:n]))
        best = best[np.lexsort((best, -total[best]))][:n]
        found.append((np.full(len(best), window), best, total[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def top_of_windows(panes: DataFrame, key: str, ratio: int, n: int, after: int, until: int) -> DataFrame:
    """``window``, ``key``, ``cnt`` and ``rnk``: the ``n`` most frequent keys of each window after ``after``, up to ``until``.

    ``panes`` has one row, ``key, pane, cnt``, for each pane and key. Ties go to the smaller key."""
    ship_package(panes.sparkSession)
    kind = panes.schema[key].dataType.simpleString()

    def rank(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows[key], null_placement="at_start"))
        names = rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
        first = group[0].as_py() * ratio + 1
        windows = range(max(first, after + 1), min(first + ratio, until + 1))
        if not windows:
            return pa.table({"window": pa.array([], pa.int64()), key: names.dictionary[:0], "cnt": pa.array([], pa.int64())})
        window, best, counts = best_of_windows(rows["pane"].to_numpy(), names.indices.to_numpy(), rows["cnt"].to_numpy(), windows, ratio, n)
        return pa.table({"window": window, key: names.dictionary.take(pa.array(best)), "cnt": counts})

    # Pane p lies in the windows p + 1 to p + ratio, which belong to one block of ``ratio`` windows or to two.
    block = floor_div(F.col("pane"), ratio)
    blocks = F.explode(F.sequence(block, floor_div(F.col("pane") + (ratio - 1), ratio)))
    dealt = panes.where((F.col("pane") + ratio > after) & (F.col("pane") < until)).select(
        key, "pane", "cnt", blocks.alias("_block"), F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("_part"))
    some = dealt.groupBy("_block", "_part").applyInArrow(rank, f"window bigint, `{key}` {kind}, cnt bigint")
    return top_n(some, ["window"], [F.col("cnt").desc(), F.col(key).asc()], n)


def rank_closed(batch: DataFrame, batch_id: int, state: str, output: str, key: str, size, slide, n: int, delay) -> None:
    """Count a micro-batch of events ``seq, key, ts`` and append the top ``n`` of the windows it closes, for use in ``foreachBatch``.

    Events with the same ``seq`` count once. An event more than ``delay`` behind the latest of earlier batches is too late and left out.
    ``state`` keeps the counts, and the events still within the delay, as later copies of others are too late anyway. A
    repeated batch starts from the same state and writes the same files again."""
    spark, slide_us, delay_us = batch.sparkSession, to_micros(slide), to_micros(delay)
    if to_micros(size) % slide_us:
        raise ValueError("the slide must divide the window size")
    ratio = to_micros(size) // slide_us
    events = batch.where(F.col("ts").isNotNull()).select("seq", key, epoch_micros("ts").alias("at"))
    kinds = {f.name: f.dataType.simpleString() for f in events.schema}

    def kept(name: str, schema: str, of: int) -> DataFrame:
        if of < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{state}/{name}/{BATCH_COL}={of}")

    recent = kept("recent", f"seq {kinds['seq']}, at bigint", batch_id - 1)
    before = recent.agg(F.max("at")).first()[0]
    before = _NEVER if before is None else before
    latest = max(before, events.agg(F.coalesce(F.max("at"), F.lit(_NEVER))).first()[0])
    # Windows are numbered by their ends. Those that end before the latest event, less the delay, are closed.
    done, closed = ((at - delay_us - 1) // slide_us for at in (before, latest))

    new = events.where(F.col("at") >= before - delay_us).dropDuplicates(["seq"])
    new = new.join(recent.select(F.col("seq").alias("_seq")), F.col("seq").eqNullSafe(F.col("_seq")), "left_anti")
    counts = f"`{key}` {kinds[key]}, pane bigint, cnt bigint"
    still_open = kept("panes", counts, batch_id - 1).where(F.col("pane") + ratio > done)
    added = new.select(key, floor_div(F.col("at"), slide_us).alias("pane"), F.lit(1).cast("bigint").alias("cnt")).unionByName(still_open)
    write_batch(added.groupBy(key, "pane").agg(F.sum("cnt").alias("cnt")), f"{state}/panes", batch_id)
    write_batch(events.select("seq", "at").unionByName(recent).where(F.col("at") >= latest - delay_us).distinct(), f"{state}/recent", batch_id)

    ranked = top_of_windows(kept("panes", counts, batch_id), key, ratio, n, done, closed)
    end = F.timestamp_micros(F.col("window") * F.lit(slide_us)).alias("window_end")
    write_batch(ranked.select(end, key, "cnt", F.col("rnk").cast("int")), output, batch_id)
