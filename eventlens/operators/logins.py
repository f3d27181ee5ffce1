"""Failed-login detection: adjacent failure pairs, the two-step pattern form,
and failure bursts within a period opened by a failure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, to_micros
from eventlens.operators.patterns import match_next
from eventlens.operators.sequence import running_total, time_chunk, with_previous
from eventlens.operators.walk import walk_groups

FAIL = "fail"


def login_events(log: DataFrame) -> DataFrame:
    """One row per event (redeliveries share ``seq``), with ``is_fail``."""
    return (
        log.select("seq", "user_id", "event_type", "ts")
        .distinct()
        .withColumn("is_fail", F.col("event_type") == F.lit(FAIL))
    )


def failure_pairs(events: DataFrame, within="2 seconds", chunk="1 hour") -> DataFrame:
    """Adjacent events of a user, both failures, less than ``within`` apart.

    Each user's events are taken in ``(ts, seq)`` order; any other event in
    between separates two failures. Pairs overlap. Returns ``user_id,
    first_ts, last_ts, first_seq, last_seq``.
    """
    fail = F.col("is_fail")
    m = match_next(events, "user_id", fail, fail, within, chunk=chunk)
    return m.select(
        "user_id", "first_ts", F.col("second_ts").alias("last_ts"), "first_seq", F.col("second_seq").alias("last_seq")
    )


def failure_pattern(events: DataFrame, within="2 seconds") -> DataFrame:
    """The two-step pattern ``fail`` strictly followed by ``fail`` within the
    bound (exclusive): ``user_id, first_ts, second_ts, first_seq, second_seq``."""
    return failure_pairs(events, within).select(
        "user_id",
        "first_ts",
        F.col("last_ts").alias("second_ts"),
        "first_seq",
        F.col("last_seq").alias("second_seq"),
    )


_BURST_SCHEMA = "user_id bigint, first_ts timestamp, last_ts timestamp, cnt bigint"


def _burst_walker(within_us: int, min_count: int):
    def walk(g):
        fail = g["is_fail"].astype(bool)
        us = g["_us"][fail].tolist()
        others = g["_us"][~fail]
        stop_us = int(others[0]) if len(others) else None
        user = int(g["user_id"][0])
        out = []
        i, n = 0, len(us)
        while i < n:
            end = us[i] + within_us
            j = i
            while j + 1 < n and us[j + 1] <= end:
                j += 1
            discarded = j + 1 == n and stop_us is not None and stop_us <= end
            if not discarded and j - i + 1 >= min_count:
                out.append((user, np.datetime64(us[i], "us"), np.datetime64(us[j], "us"), j - i + 1))
            i = j + 1
        return out

    return walk


def failure_bursts(events: DataFrame, within="2 seconds", min_count: int = 2, chunk="1 hour") -> DataFrame:
    """Periods opened by a failure and lasting ``within`` (inclusive) that
    gather at least ``min_count`` failures, unless another event inside the
    period discards it. Returns ``user_id, first_ts, last_ts, cnt``.

    A period depends on where the previous one ended, so it is found by a
    short walk. The walk never needs to look across a non-failure event or a
    gap longer than ``within``: after either, no period can still be open.
    Those points cut each user's events into independent *runs* (numbered by
    a chunked running count, so a busy user is spread over many tasks), and
    only the runs are walked, in parallel, each with its terminating event.
    """
    w_us = to_micros(within)
    p = with_previous(events, ["user_id"], ["ts", "seq"], ["is_fail", "ts"], time_chunk("ts", chunk))
    gap = epoch_micros("ts") - epoch_micros("prev_ts")
    starts_run = F.col("is_fail") & (
        ~F.coalesce(F.col("prev_is_fail"), F.lit(False)) | (gap > F.lit(w_us))
    )
    numbered = running_total(
        p.withColumn("_start", starts_run.cast("bigint")),
        ["user_id"],
        ["ts", "seq"],
        F.col("_start"),
        time_chunk("ts", chunk),
        name="run",
    )
    # A run holds its failures plus the non-failure event right after them.
    members = numbered.where(
        F.col("is_fail") | F.coalesce(F.col("prev_is_fail"), F.lit(False))
    ).where(F.col("run") > 0)
    members = members.select("user_id", "run", "seq", "is_fail", epoch_micros("ts").alias("_us"))
    return walk_groups(
        members,
        ["user_id", "run"],
        ["_us", "seq"],
        ["is_fail"],
        _burst_walker(w_us, min_count),
        _BURST_SCHEMA,
        ["user_id", "first_ts", "last_ts", "cnt"],
    )


__all__ = ["login_events", "failure_pairs", "failure_pattern", "failure_bursts"]
