"""Rankings of closed windows against a plain count, over made-up events in several batches."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlens.streaming.common import read_batches
from eventlens.streaming.toplists import rank_closed

MINUTE = 60_000_000


def expected(batches, ratio, n, delay):
    """Top rows per window in minutes, the number of panes and keys at the end, and how many events came too late."""
    seen, latest, counts, panes, late = set(), None, Counter(), set(), 0
    for batch in batches:
        before = latest
        for seq, item, at in batch:
            if before is not None and at < before - delay:
                late += seq not in seen
            elif seq not in seen:
                seen.add(seq)
                counts.update((at // MINUTE + i, item) for i in range(1, ratio + 1))
                panes.add((at // MINUTE, item))
            latest = max(at, latest or at)
    windows = {}
    for (window, item), cnt in counts.items():
        if window * MINUTE < latest - delay:
            windows.setdefault(window, []).append((-cnt, item))
    rows = {(w, item, -cnt, rank) for w, some in windows.items() for rank, (cnt, item) in enumerate(sorted(some)[:n], 1)}
    return rows, len(panes), late


def test_closed_windows_are_ranked_once_and_counts_are_not_copied(spark, tmp_path):
    rng = random.Random(7)
    events = [(i, rng.choice([1, 2, 2, *range(3, 12)]), i * MINUTE // 10 - rng.choice([0, 0, 0, 2, 9]) * MINUTE // 2 + 10**9 * MINUTE) for i in range(900)]
    batches = [events[:300], events[290:301] + events[300:500], events[499:900] + events[880:]]
    delay, state, out = 1, str(tmp_path / "state"), str(tmp_path / "out")
    for i in (0, 1, 1, 2):
        batch = spark.createDataFrame(batches[i], "seq bigint, item bigint, us bigint").select("seq", "item", F.timestamp_micros("us").alias("ts"))
        rank_closed(batch, i, state, out, "item", "12 minutes", "1 minute", 3, f"{delay} minutes")
    rows, panes, late = expected(batches, 12, 3, delay * MINUTE)
    found = read_batches(spark, out).select(F.unix_micros("window_end") / MINUTE, "item", "cnt", "rnk").collect()
    assert len(found) == len(rows) > 200 and set(map(tuple, found)) == rows and late > 0
    assert spark.read.parquet(f"{state}/panes").select("pane", "item").distinct().count() == panes
    assert spark.read.parquet(f"{state}/panes/_batch=2").groupBy("pane", "item").count().where("count > 1").count() == 0
