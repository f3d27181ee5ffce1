"""Visits, channel conversion, resumed consumer groups and deleted posts: hand-worked answers and repeated runs."""

from __future__ import annotations

import datetime as dt

from eventlens.operators.marketing import channel_conversion
from eventlens.operators.traffic import user_sessions
from eventlens.plans.messages import resume_consumer_group


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 5, 4, 23, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_a_pause_over_the_gap_starts_a_new_visit(spark):
    rows = [(3, 1, "buy", at(61)), (1, 1, "pv", at(0)), (2, 1, "PV", at(30)), (2, 1, "PV", at(30)), (4, 2, "fav", at(5))]
    events = spark.createDataFrame(rows, "seq bigint, user_id bigint, behavior string, ts timestamp")
    got = sorted((r.user_id, r.events, r.views, r.carts, r.favs, r.buys) for r in user_sessions(events).collect())
    assert got == [(1, 1, 0, 0, 0, 1), (1, 2, 1, 0, 0, 0), (2, 1, 0, 0, 1, 0)]
    assert user_sessions(events, "31 minutes").count() == 2


def test_steps_count_only_in_order_and_within_one_channel(spark):
    rows = [
        ("a", "CLICK", None, at(1)), ("a", "DOWNLOAD", None, at(1)), ("a", "INSTALL", None, at(0)),
        ("b", "CLICK", "x", at(1)), ("b", "DOWNLOAD", "x", at(2)), ("b", "INSTALL", "x", at(3)), ("b", "UNINSTALL", "x", at(3)),
        ("c", "CLICK", "x", at(5)), ("c", "DOWNLOAD", "y", at(6)), ("c", "click", "y", at(0)),
    ]
    events = spark.createDataFrame(rows, "user_id string, behavior string, channel string, ts timestamp")
    got = {tuple(r) for r in channel_conversion(events.unionAll(events)).collect()}
    assert got == {(None, 1, 1, 0, 0), ("x", 2, 1, 1, 1)}


def test_a_second_run_of_a_group_reads_nothing(spark, sf_small, tmp_path):
    target = str(tmp_path / "group")
    assert resume_consumer_group(spark, sf_small, target=target).count() > 0
    assert resume_consumer_group(spark, sf_small, target=target).count() == 0
    latest = resume_consumer_group(spark, sf_small, group="nobody", reset="latest", target=target)
    assert latest.count() == 0
