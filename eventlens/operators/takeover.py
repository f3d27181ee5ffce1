"""Accounts that may have been broken into: logins that succeed right after failures, and what follows in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, to_micros
from eventlens.operators.sequence import running_total, time_chunk, with_previous

SUCCESS = "success"


def suspicious_logins(events: DataFrame, within="2 seconds", wait="1 minute", chunk="1 hour") -> DataFrame:
    """Successful logins at most ``wait`` after an unbroken run of failures that holds two less than ``within`` apart.

    ``events`` are those of :func:`eventlens.operators.logins.login_events`. A run and the event that ends it get one
    number per user, so runs are aggregates and however busy a user is, no task holds all of their logins.
    Returns ``login_seq, user_id, login_ts, fails``.
    """
    order, fail = ["ts", "seq"], F.col("is_fail")
    p = with_previous(events, ["user_id"], order, ["is_fail", "ts"], time_chunk("ts", chunk))
    ended = running_total(p, ["user_id"], order, (~fail).cast("bigint"), time_chunk("ts", chunk), "ended")
    close = fail & F.col("prev_is_fail") & (epoch_micros("ts") - epoch_micros("prev_ts") < to_micros(within))
    runs = ended.groupBy("user_id", (F.col("ended") - (~fail).cast("bigint")).alias("run")).agg(
        F.count_if(fail).alias("fails"),
        F.bool_or(F.coalesce(close, F.lit(False))).alias("burst"),
        F.max(F.when(fail, F.col("ts"))).alias("last_fail"),
        F.max(F.when(F.col("event_type") == SUCCESS, F.struct("seq", "ts"))).alias("login"),
    )
    soon = epoch_micros("login.ts") - epoch_micros("last_fail") <= to_micros(wait)
    return runs.where(F.col("burst") & soon).select(
        F.col("login.seq").alias("login_seq"), "user_id", F.col("login.ts").alias("login_ts"), "fails"
    )


def activity_after(logins: DataFrame, behavior: DataFrame, watch="24 hours", chunk="1 day") -> DataFrame:
    """``login_seq`` with the numbers of ``events``, ``carts`` and ``buys`` of the user within ``watch`` of the login.

    Each login marks the start and the end of its span among the user's events, and the running totals at both give
    the number between them. So logins are never paired with events, however many spans overlap.
    """
    kinds = F.array_compact(F.array(F.lit("events"), F.when(F.col("behavior") == "cart", "carts"), F.when(F.col("behavior") == "buy", "buys")))
    done = behavior.select("seq", "user_id", "behavior", "ts").distinct().join(logins.select("user_id"), "user_id", "left_semi")
    counted = done.select("user_id", F.explode(kinds).alias("kind"), "ts", F.lit(1).alias("is_event"), F.lit(None).cast("bigint").alias("login_seq"), F.lit(0).alias("sign"))
    end = F.timestamp_micros(epoch_micros("login_ts") + to_micros(watch))
    edges = F.array(F.struct(F.col("login_ts").alias("ts"), F.lit(-1).alias("sign")), F.struct(end.alias("ts"), F.lit(1).alias("sign")))
    marks = logins.select("user_id", "login_seq", F.explode(edges).alias("edge")).select(
        "user_id", F.explode(F.array(*map(F.lit, ("events", "carts", "buys")))).alias("kind"), "edge.ts", F.lit(0).alias("is_event"), "login_seq", "edge.sign"
    )
    # At equal times marks come first: an event at the login counts, one at the end does not.
    totals = running_total(counted.unionByName(marks), ["user_id", "kind"], ["ts", "is_event"], F.col("is_event").cast("bigint"), time_chunk("ts", chunk), "so_far")
    between = [F.sum(F.when(F.col("kind") == k, F.col("sign") * F.col("so_far")).otherwise(0)).alias(k) for k in ("events", "carts", "buys")]
    return totals.where("sign <> 0").groupBy("login_seq").agg(*between)


def takeover_review(login_log: DataFrame, events: DataFrame, behavior: DataFrame, within="2 seconds", wait="1 minute", watch="24 hours") -> DataFrame:
    """Each suspicious login with its address and what the account did in the shop within ``watch`` of it."""
    logins = suspicious_logins(events, within, wait)
    # Redelivered rows of one login are equal, so any of their addresses will do.
    addresses = login_log.where(F.col("event_type") == SUCCESS).groupBy(F.col("seq").alias("login_seq")).agg(F.first("ip").alias("ip"))
    found = logins.join(addresses, "login_seq").join(activity_after(logins, behavior, watch), "login_seq")
    return found.select("login_seq", "user_id", "login_ts", "ip", "fails", "events", "carts", "buys")
