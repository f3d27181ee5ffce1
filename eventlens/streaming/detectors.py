"""Detectors for :func:`eventlens.streaming.ordered.ordered_process`.

Each mirrors a batch operator: the same rules, applied event by event in
``(ts, tie)`` order as the watermark releases them. Times are epoch ms.
"""

from __future__ import annotations

from eventlens.streaming.ordered import Detector


class FailurePairs(Detector):
    """Adjacent failures of a user less than ``within_ms`` apart."""

    def __init__(self, within_ms: int = 2000, fail: str = "fail"):
        self.within_ms, self.fail = within_ms, fail

    def initial(self) -> dict:
        return {"prev": None}

    def on_event(self, st, key, ev):
        out = []
        is_fail = ev["event_type"] == self.fail
        prev = st["prev"]
        if is_fail and prev and prev[0] and ev["ts_ms"] - prev[1] < self.within_ms:
            out.append((key[0], prev[1], ev["ts_ms"], prev[2], ev["seq"]))
        st["prev"] = [is_fail, ev["ts_ms"], ev["seq"]]
        return out


class SensorAlerts(Detector):
    """Jump alerts (change above ``threshold``) and rising-temperature timers
    (``duration_ms`` without a fall)."""

    def __init__(self, threshold: float = 10.0, duration_ms: int = 10_000):
        self.threshold, self.duration_ms = threshold, duration_ms

    def initial(self) -> dict:
        return {"prev": None, "timer": None}

    def on_event(self, st, key, ev):
        out = []
        temp, prev = ev["temperature"], st["prev"]
        if prev is not None:
            if abs(temp - prev) > self.threshold:
                out.append(("jump", key[0], ev["ts_ms"], ev["line_no"], prev, temp))
            if temp > prev and st["timer"] is None:
                st["timer"] = ev["ts_ms"] + self.duration_ms
            elif temp < prev:
                st["timer"] = None
        st["prev"] = temp
        return out

    def next_timer(self, st):
        return st["timer"]

    def on_timer(self, st, key, at):
        st["timer"] = None
        return [("rising", key[0], at, None, None, None)]


class OrderSettlement(Detector):
    """Settle an order once, at its first event + ``horizon_ms``, from its
    earliest create and pay up to then. Only the mark that it is settled stays,
    for good: without it a later event would settle the order again."""

    def __init__(self, timeout_ms: int = 900_000, horizon_ms: int = 900_000):
        if horizon_ms < timeout_ms:
            raise ValueError("the horizon must not be below the timeout")
        self.timeout_ms, self.horizon_ms = timeout_ms, horizon_ms

    def initial(self) -> dict:
        return {"first": None, "create": None, "pay": None, "settled": False}

    def on_event(self, st, key, ev):
        if st["settled"]:
            return []
        t = ev["ts_ms"]
        if st["first"] is None:
            st["first"] = t
        if t > st["first"] + self.horizon_ms:
            return []
        kind = ev["event_type"]
        if kind == "create" and (st["create"] is None or t < st["create"]):
            st["create"] = t
        if kind == "pay" and (st["pay"] is None or t < st["pay"]):
            st["pay"] = t
        return []

    def next_timer(self, st):
        if st["settled"] or st["first"] is None:
            return None
        return st["first"] + self.horizon_ms

    def on_timer(self, st, key, at):
        c, p = st["create"], st["pay"]
        st.clear()
        st["settled"] = True
        if c is None and p is None:
            return []
        if c is None:
            status = "pay_without_create"
        elif p is None:
            status = "timeout"
        elif p >= c + self.timeout_ms:
            status = "paid_late"
        else:
            status = "paid"
        return [(key[0], c, p, status)]


class ClickCap(Detector):
    """Pass the first ``cap`` clicks of a (user, ad, day) group; warn once on
    click ``cap + 1``."""

    def __init__(self, cap: int = 100):
        self.cap = cap

    def initial(self) -> dict:
        return {"n": 0}

    def on_event(self, st, key, ev):
        st["n"] += 1
        n = st["n"]
        user, ad, day = key
        if n <= self.cap:
            return [("click", ev["seq"], user, ad, ev["province"], ev["city"], ev["ts_ms"], day)]
        if n == self.cap + 1:
            return [("warning", ev["seq"], user, ad, None, None, ev["ts_ms"], day)]
        return []
