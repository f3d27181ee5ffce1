"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only spark {only_a}; only sql {only_b}"
