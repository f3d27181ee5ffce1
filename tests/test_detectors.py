"""Login, order, payment, ad-click and sensor operators: boundary cases on
small built rows, and brute-force checks for the walks that have no SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventlens.operators import ads as A
from eventlens.operators import logins as L
from eventlens.operators import orders as O
from eventlens.sources.ingest import parse_sensor_lines

H = dt.datetime(2026, 5, 4, 10, 0, 0)


def at(sec: float) -> dt.datetime:
    return H + dt.timedelta(seconds=sec)


def logins(spark, rows):
    return L.login_events(spark.createDataFrame(rows, "seq bigint, user_id bigint, ip string, event_type string, ts timestamp"))


def test_failure_pairs_overlap_and_bound(spark):
    ev = logins(spark, [(i, 1, None, "fail", at(t)) for i, t in enumerate([0, 1, 2, 4])])
    got = sorted((r.first_ts, r.last_ts) for r in L.failure_pairs(ev).collect())
    assert got == [(at(0), at(1)), (at(1), at(2))]


def test_other_event_separates_failures(spark):
    ev = logins(spark, [(1, 1, None, "fail", at(0)), (2, 1, None, "success", at(0)), (3, 1, None, "fail", at(1))])
    assert L.failure_pairs(ev).count() == 0


def test_failure_burst_example(spark):
    ev = logins(spark, [(i, 1, None, "fail", at(t)) for i, t in enumerate([0, 1, 2, 4])])
    got = [(r.first_ts, r.last_ts, r.cnt) for r in L.failure_bursts(ev).collect()]
    assert got == [(at(0), at(2), 3)]


def _bursts_brute(events, within, min_count):
    out = []
    by_user = {}
    for seq, user, kind, t in sorted(events, key=lambda e: (e[1], e[3], e[0])):
        by_user.setdefault(user, []).append((t, seq, kind))
    for user, evs in by_user.items():
        period = None  # [opener, last, count]
        for t, _, kind in evs:
            if period is not None and t > period[0] + within:
                if period[2] >= min_count:
                    out.append((user, period[0], period[1], period[2]))
                period = None
            if kind == "fail":
                if period is None:
                    period = [t, t, 1]
                else:
                    period[1], period[2] = t, period[2] + 1
            elif period is not None:
                period = None
        if period is not None and period[2] >= min_count:
            out.append((user, period[0], period[1], period[2]))
    return sorted(out)


def test_failure_bursts_match_brute_force(spark):
    rnd = random.Random(7)
    events, seq = [], 0
    for user in range(5):
        t = 0
        for _ in range(120):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
            seq += 1
            events.append((seq, user, rnd.choice(["fail", "fail", "fail", "success", "FAIL", "logout"]), t))
    rows = [(s, u, None, k, at(t)) for s, u, k, t in events] + [(s, u, None, k, at(t)) for s, u, k, t in events[:30]]
    got = sorted(
        (r.user_id, int((r.first_ts - H).total_seconds()), int((r.last_ts - H).total_seconds()), r.cnt)
        for r in L.failure_bursts(logins(spark, rows), within="2 seconds").collect()
    )
    assert got == _bursts_brute(events, 2, 2)


ORDER_CASES = [
    # events (kind, second), pattern status, deadline status, pay status
    ([("create", 0), ("pay", 899)], "matched", "paid", "paid"),
    ([("create", 0), ("pay", 900)], "timeout", "paid", "paid_late"),
    ([("create", 0), ("pay", 901)], "timeout", "timeout", "paid_late"),
    ([("create", 0)], "timeout", "timeout", "timeout"),
    ([("pay", 0)], None, None, "pay_without_create"),
    ([("pay", 0), ("create", 1)], "timeout", None, "paid"),
]


@pytest.mark.parametrize("events,pattern,deadline,status", ORDER_CASES)
def test_order_boundaries(spark, events, pattern, deadline, status):
    rows = [(i, 42, kind, "tx1" if kind == "pay" else "", at(t)) for i, (kind, t) in enumerate(events)]
    log = spark.createDataFrame(rows, "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp")
    p = O.timeout_pattern(O.order_events(log)).collect()
    assert (p[0].status if p else None) == pattern
    d = O.deadline_verdicts(log).collect()
    assert (d[0].status if d else None) == deadline
    assert O.pay_status(log).collect()[0].status == status


@pytest.mark.parametrize("receipt_at,statuses", [(5, ["matched"]), (15, ["matched"]), (16, ["unmatched_pay", "unmatched_receipt"])])
def test_reconcile_bounds(spark, receipt_at, statuses):
    log = spark.createDataFrame([(1, 7, "pay", "tx9", at(10))], "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp")
    rec = spark.createDataFrame([("tx9", "card", at(receipt_at))], "tx_id string, pay_channel string, ts timestamp")
    got = sorted(r.status for r in O.reconcile_payments(O.pays(log), O.receipts(rec)).collect())
    assert got == statuses


def test_band_join_equals_plain_join(spark):
    rnd = random.Random(3)
    left = spark.createDataFrame([(i, f"k{rnd.randint(0, 4)}", at(rnd.randint(0, 300))) for i in range(150)], "id int, k string, lt timestamp")
    right = spark.createDataFrame([(j, f"k{rnd.randint(0, 4)}", at(rnd.randint(0, 300))) for j in range(150)], "jd int, rk string, rt timestamp")
    ours = O.band_join(left, right.withColumnRenamed("rk", "k"), ["k"], "lt", "rt", -7, 3)
    plain = left.join(right, (left.k == right.rk) & (right.rt >= left.lt - dt.timedelta(seconds=7)) & (right.rt <= left.lt + dt.timedelta(seconds=3)))
    assert sorted((r.id, r.jd) for r in ours.collect()) == sorted((r.id, r.jd) for r in plain.collect())
    anti = O.band_join(left, right.withColumnRenamed("rk", "k"), ["k"], "lt", "rt", -7, 3, "left_anti")
    assert sorted(r.id for r in anti.collect()) == sorted(set(range(150)) - {r.id for r in plain.collect()})


def test_click_cap_and_warning(spark):
    rows = [(i, 1, 2, "P", "C", at(i)) for i in range(101)] + [(500, 1, 2, "P", "C", at(86400))]
    clicks = A.clicks(spark.createDataFrame(rows, "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp"))
    assert A.cap_clicks(clicks).count() == 101
    warn = A.click_blacklist(clicks).collect()
    assert [(w.seq, w.day) for w in warn] == [(100, H.date())]


SENSOR_SAMPLE = [
    "sensor_1, 1547718199, 35.80018327300259",
    "sensor_6, 1547718201, 15.402984393403084",
    "sensor_7, 1547718202, 6.720945201171228",
    "sensor_10, 1547718205, 38.1010676048993444",
    "sensor_1, 1547718199, 35.80018327304564",
    "sensor_1, 1547718199, 35.800183273002454",
    "sensor_6, 1547718199, 35.80018327300259",
]


@pytest.fixture
def sample_readings(spark):
    lines = spark.createDataFrame(list(enumerate(SENSOR_SAMPLE, start=1)), "line_no bigint, value string")
    return parse_sensor_lines(lines).good


def test_sensor_ingest_quarantines_bad_lines(spark):
    # made-up reading lines: good ones with odd spacing and several malformed ones
    lines = [(1, "sensor_7, 1777852800, 21.504"), (2, "\tsensor_8 ,1777852801,\t-3e1 , extra"), (3, "sensor_9, , 3.0"),
             (4, "sensor_9, 1777852800, n/a"), (5, ""), (6, ", 1777852800, 1.0"), (7, "sensor_1,1777852800"),
             (8, "sensor_2, 1.5, 3.0"), (9, "sensor_3, 1777852800, 1e400")]
    p = parse_sensor_lines(spark.createDataFrame(lines, "line_no bigint, value string"))
    good = {r.line_no: (r.id, r.temperature) for r in p.good.collect()}
    assert good == {1: ("sensor_7", 21.504), 2: ("sensor_8", -30.0)}
    assert sorted(r.line_no for r in p.bad.collect()) == [3, 4, 5, 6, 7, 8, 9]


def readings(spark, rows):
    return spark.createDataFrame(
        [(i, "s", at(t), float(temp)) for i, (t, temp) in enumerate(rows)],
        "line_no bigint, id string, ts timestamp, temperature double",
    )


def _rising_brute(rows, d):
    out, timer, prev = [], None, None
    for t, temp in rows:
        if timer is not None and t > timer:
            out.append(timer)
            timer = None
        if prev is not None:
            if temp > prev and timer is None:
                timer = t + d
            elif temp < prev:
                timer = None
        prev = temp
    if timer is not None:
        out.append(timer)
    return out


def test_double_text_forms(spark):
    from eventlens.functions.exprs import double_text

    df = spark.createDataFrame([(21.504,), (21.0,), (1.5e-4,), (-2e7,), (0.001,)], "x double")
    assert [r.t for r in df.select(double_text("x").alias("t")).collect()] == ["21.504", "21.0", "1.5E-4", "-2.0E7", "0.001"]


def _file_writer(folder):
    def write(rows):
        import json
        import uuid

        out = [r.asDict() for r in rows]
        if out:
            with open(f"{folder}/{uuid.uuid4().hex}.json", "w") as fh:
                json.dump(out, fh)

    return write
