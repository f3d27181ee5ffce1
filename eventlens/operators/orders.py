"""Order timeouts and payment reconciliation.

* :func:`timeout_pattern` -- each create followed by its first later pay.
* :func:`deadline_verdicts`, :func:`pay_status` -- one verdict per order from
  its earliest create and pay.
* :func:`band_join` -- equi-join plus a time band, planned as an equi-join on
  ``(key, time bucket)`` so that one busy key is spread over many tasks.
* :func:`match_payments`, :func:`reconcile_payments`, :func:`settlement`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros
from eventlens.operators.patterns import match_followed_by

CREATE, PAY = "create", "pay"


def order_events(log: DataFrame) -> DataFrame:
    """One row per order event; redeliveries share ``seq``."""
    return log.select("seq", "order_id", "event_type", "tx_id", "ts").distinct()


def timeout_pattern(events: DataFrame, within="15 minutes") -> DataFrame:
    """For every create, the first pay of the same order after it in
    ``(ts, seq)`` order, ``matched`` when strictly inside ``within``, else
    ``timeout`` with a null ``pay_ts``. A pay without an earlier create gives
    nothing. Returns ``order_id, create_seq, create_ts, pay_ts, status``."""
    m = match_followed_by(
        events.where(F.col("event_type").isin(CREATE, PAY)),
        "order_id",
        F.col("event_type") == CREATE,
        F.col("event_type") == PAY,
        within,
    )
    return m.select(
        "order_id",
        F.col("first_seq").alias("create_seq"),
        F.col("first_ts").alias("create_ts"),
        F.col("second_ts").alias("pay_ts"),
        "status",
    )


def first_create_and_pay(log: DataFrame) -> DataFrame:
    """Per order, the earliest create time and the earliest pay time.

    A plain aggregate: repeated rows cannot change a minimum, so no
    de-duplication is needed, and partial aggregation runs before the shuffle.
    """
    return log.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == PAY, F.col("ts"))).alias("pay_ts"),
    )


def deadline_verdicts(log: DataFrame, timeout="15 minutes") -> DataFrame:
    """``paid`` or ``timeout`` at create + ``timeout`` (a pay at the deadline
    counts); no row without a create or when the pay came first."""
    t_us = to_micros(timeout)
    o = first_create_and_pay(log).where(F.col("create_ts").isNotNull())
    o = o.where(F.col("pay_ts").isNull() | (F.col("pay_ts") >= F.col("create_ts")))
    deadline = F.timestamp_micros(epoch_micros("create_ts") + F.lit(t_us))
    paid = F.col("pay_ts").isNotNull() & (F.col("pay_ts") <= deadline)
    return o.select(
        "order_id",
        deadline.alias("deadline"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
    )


def status_of(create_ts: Column, pay_ts: Column, t_us: int) -> Column:
    """``paid`` / ``paid_late`` / ``timeout`` / ``pay_without_create``."""
    late = epoch_micros(pay_ts) >= epoch_micros(create_ts) + F.lit(t_us)
    return (
        F.when(create_ts.isNull(), F.lit("pay_without_create"))
        .when(pay_ts.isNull(), F.lit("timeout"))
        .when(late, F.lit("paid_late"))
        .otherwise(F.lit("paid"))
    )


def pay_status(log: DataFrame, timeout="15 minutes") -> DataFrame:
    """One status per order with a create or a pay:
    ``order_id, create_ts, pay_ts, status``."""
    t_us = to_micros(timeout)
    o = first_create_and_pay(log).where(F.col("create_ts").isNotNull() | F.col("pay_ts").isNotNull())
    return o.select(
        "order_id", "create_ts", "pay_ts", status_of(F.col("create_ts"), F.col("pay_ts"), t_us).alias("status")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_ts: str,
    right_ts: str,
    lower,
    upper,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (bounds included).

    The band is turned into an extra equi-join key: the left side is cut into
    buckets as wide as the band, and each right row is copied to the (at most
    two) left buckets it can match. A key with a great many rows over time is
    thus split by bucket across tasks instead of being paired in one task.
    Every matching pair meets exactly once, so ``inner``, ``left``, ``left_semi``
    and ``left_anti`` are exact. Column names of the two sides must differ.
    """
    lo, hi = to_micros(lower), to_micros(upper)
    if hi < lo:
        raise ValueError("upper must not be below lower")
    width = max(hi - lo, 1_000_000)
    lb = left.withColumn("_lbucket", floor_div(epoch_micros(left_ts), width))
    r_us = epoch_micros(right_ts)
    rb = right.withColumn(
        "_rbucket",
        F.explode(F.sequence(floor_div(r_us - F.lit(hi), width), floor_div(r_us - F.lit(lo), width))),
    )
    for k in keys:
        rb = rb.withColumnRenamed(k, f"_r_{k}")
    lus, rus = epoch_micros(lb[left_ts]), epoch_micros(rb[right_ts])
    cond = reduce(lambda a, b: a & b, [lb[k] == rb[f"_r_{k}"] for k in keys])
    cond = cond & (lb["_lbucket"] == rb["_rbucket"]) & (rus >= lus + F.lit(lo)) & (rus <= lus + F.lit(hi))
    joined = lb.join(rb, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_lbucket")
    for k in keys:
        joined = joined.drop(f"_r_{k}")
    return joined.drop("_lbucket", "_rbucket")


def pays(log: DataFrame) -> DataFrame:
    """Pay events with a usable transaction id, one per ``seq``."""
    return (
        log.where(
            (F.col("event_type") == PAY) & F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit(""))
        )
        .select("seq", "order_id", "tx_id", F.col("ts").alias("pay_ts"))
        .distinct()
    )


def receipts(log: DataFrame) -> DataFrame:
    """Provider receipts; exact repeated rows count once."""
    return log.select(
        F.col("tx_id").alias("r_tx_id"), "pay_channel", F.col("ts").alias("receipt_ts")
    ).distinct()


def _pairs(p: DataFrame, r: DataFrame, lower, upper) -> DataFrame:
    rr = r.withColumnRenamed("r_tx_id", "tx_id")
    return band_join(p, rr, ["tx_id"], "pay_ts", "receipt_ts", lower, upper)


def match_payments(pay_df: DataFrame, receipt_df: DataFrame, lower="-5 seconds", upper="5 seconds") -> DataFrame:
    """Every pay-receipt pair of one transaction within the band:
    ``tx_id, order_id, pay_ts, pay_channel, receipt_ts``."""
    return _pairs(pay_df, receipt_df, lower, upper).select(
        "tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"
    )


def reconcile_payments(pay_df: DataFrame, receipt_df: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Matched pairs, pays without a receipt in time and receipts without a pay
    in time, with a ``status`` column. ``tolerance=None`` ignores times."""
    rr = receipt_df.withColumnRenamed("r_tx_id", "tx_id")
    found = rr.withColumn("_found", F.lit(True))
    if tolerance is None:
        by_pay = pay_df.join(found, "tx_id", "left")
        lonely_receipts = rr.join(pay_df.select("tx_id"), "tx_id", "left_anti")
    else:
        t = dt.timedelta(microseconds=to_micros(tolerance))
        by_pay = band_join(pay_df, found, ["tx_id"], "pay_ts", "receipt_ts", -t, t, "left")
        lonely_receipts = band_join(rr, pay_df, ["tx_id"], "receipt_ts", "pay_ts", -t, t, "left_anti")
    status = F.when(F.col("_found"), F.lit("matched")).otherwise(F.lit("unmatched_pay"))
    of_pays = by_pay.select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", status.alias("status"))
    of_receipts = lonely_receipts.select(
        "tx_id", F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("timestamp").alias("pay_ts"),
        "pay_channel", "receipt_ts", F.lit("unmatched_receipt").alias("status"),
    )
    return of_pays.unionByName(of_receipts)


def settlement(log: DataFrame, receipt_df: DataFrame, timeout="15 minutes", tolerance="5 seconds") -> DataFrame:
    """Each order's pay status plus the earliest receipt confirming its
    payment (its earliest pay, smallest ``seq`` among equal times):
    ``order_id, create_ts, pay_ts, status, receipt_ts, confirmed``."""
    t = dt.timedelta(microseconds=to_micros(tolerance))
    status = pay_status(log, timeout)
    first_pay = (
        log.where(F.col("event_type") == PAY)
        .groupBy("order_id")
        .agg(F.min_by(F.struct("tx_id", "seq"), F.struct("ts", "seq")).alias("_p"), F.min("ts").alias("_pts"))
        .select("order_id", F.col("_p.tx_id").alias("tx_id"), F.col("_pts").alias("pay_ts"))
        .where(F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))
    )
    rr = receipt_df.withColumnRenamed("r_tx_id", "tx_id")
    confirmed = (
        band_join(first_pay, rr, ["tx_id"], "pay_ts", "receipt_ts", -t, t)
        .groupBy("order_id")
        .agg(F.min("receipt_ts").alias("receipt_ts"))
    )
    out = status.join(confirmed, "order_id", "left")
    return out.select(
        "order_id", "create_ts", "pay_ts", "status", "receipt_ts",
        F.col("receipt_ts").isNotNull().alias("confirmed"),
    )
