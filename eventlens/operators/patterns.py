"""Two-step event patterns per key, in ``(ts, tie)`` order.

* :func:`match_next` -- a first event *immediately* followed by a second one
  (strict contiguity), less than ``within`` apart.
* :func:`match_followed_by` -- each first event with the first later second
  event, other events skipped (relaxed contiguity); ``matched`` when it comes
  less than ``within`` later, ``timeout`` otherwise.

Both work on any DataFrame with a key, an event time and a unique
tie-breaker, with the step conditions given as ``Column`` predicates. The
previous-event lookup is the chunked scan of :mod:`eventlens.operators.sequence`,
so a key with a huge number of events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, to_micros
from eventlens.operators.sequence import running_last, time_chunk, with_previous


def match_next(
    events: DataFrame,
    key: str,
    first: Column,
    second: Column,
    within="2 seconds",
    ts: str = "ts",
    tie: str = "seq",
    chunk="1 hour",
) -> DataFrame:
    """Pairs of adjacent events of a key, the earlier passing ``first`` and
    the very next one passing ``second``, less than ``within`` apart
    (bound excluded). Returns ``key, first_ts, second_ts, first_seq,
    second_seq`` (``seq`` standing for the tie-breaker)."""
    w_us = to_micros(within)
    e = events.withColumn("_is_first", F.coalesce(first, F.lit(False))).withColumn(
        "_is_second", F.coalesce(second, F.lit(False))
    )
    p = with_previous(e, [key], [ts, tie], ["_is_first", ts, tie], time_chunk(ts, chunk))
    hit = (
        F.col("_is_second")
        & F.coalesce(F.col("prev__is_first"), F.lit(False))
        & ((epoch_micros(ts) - epoch_micros(f"prev_{ts}")) < F.lit(w_us))
    )
    return p.where(hit).select(
        key,
        F.col(f"prev_{ts}").alias("first_ts"),
        F.col(ts).alias("second_ts"),
        F.col(f"prev_{tie}").alias("first_seq"),
        F.col(tie).alias("second_seq"),
    )


def match_followed_by(
    events: DataFrame,
    key: str,
    first: Column,
    second: Column,
    within="15 minutes",
    ts: str = "ts",
    tie: str = "seq",
    chunk="1 day",
) -> DataFrame:
    """Every event passing ``first`` with the first later event of its key
    passing ``second`` (others skipped). Returns ``key, first_seq, first_ts,
    second_ts, status``: ``matched`` when the second event comes less than
    ``within`` later, else ``timeout`` with ``second_ts`` null.

    The next second event is an as-of lookup over the key's events in
    descending order, chunked by time."""
    w_us = to_micros(within)
    e = events.withColumn("_is_first", F.coalesce(first, F.lit(False))).withColumn(
        "_second_ts", F.when(F.coalesce(second, F.lit(False)), F.col(ts))
    )
    # Descending order (negated time and tie) turns "the first later second
    # event" into "the last second event strictly before" this row.
    e = e.withColumn("_rev_us", -epoch_micros(ts)).withColumn("_rev_tie", -F.col(tie))
    nxt = running_last(
        e, [key], ["_rev_us", "_rev_tie"], "_second_ts", -time_chunk(ts, chunk), "_next_second",
        include_current=False,
    )
    firsts = nxt.where("_is_first")
    ok = F.col("_next_second").isNotNull() & (
        epoch_micros("_next_second") < epoch_micros(ts) + F.lit(w_us)
    )
    return firsts.select(
        key,
        F.col(tie).alias("first_seq"),
        F.col(ts).alias("first_ts"),
        F.when(ok, F.col("_next_second")).alias("second_ts"),
        F.when(ok, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
    )
