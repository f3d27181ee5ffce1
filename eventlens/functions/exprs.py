"""Small column expressions used across operators.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "s": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
}


def to_micros(value) -> int:
    """Convert a duration to whole microseconds.

    Accepts ``datetime.timedelta``, a number of seconds, or text such as
    ``"1 hour"``, ``"5 minutes"``, ``"10s"`` or ``"-5 seconds"``.
    """
    if value is None:
        raise ValueError("duration must not be None")
    if isinstance(value, _dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    m = re.fullmatch(r"\s*([+-]?\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", str(value))
    unit = m.group(2).lower() if m else ""
    unit = unit if unit in _UNIT_MICROS else unit.removesuffix("s")
    if unit not in _UNIT_MICROS:
        raise ValueError(f"cannot read duration {value!r}")
    return int(round(float(m.group(1)) * _UNIT_MICROS[unit]))


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since the Unix epoch of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def ts_from_micros(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(c)


def floor_div(col: str | Column, n: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n)).cast("bigint")


#: White space trimmed around fields: space, tab, line feed, vertical tab,
#: form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(col: str | Column) -> Column:
    """Trim every kind of surrounding white space (Spark's ``trim`` keeps tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def double_text(col: str | Column) -> Column:
    """A double as the shortest text that reads back to it, JVM style.

    Plain notation with at least one fractional digit (``21.0``) between
    1e-3 and 1e7, otherwise ``mantissa E exponent`` (``1.5E-4``); this is the
    format of a cast to string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("string")


def bloom_bit(user: str | Column, bits: int = 1 << 29, seed: int = 61) -> Column:
    """One-hash bitmap position of an id: ``h = h * seed + code`` over its
    decimal digits, then ``h mod bits``.

    ``bits`` must be a power of two, so reducing after every step gives the
    same result as reducing once at the end and never overflows.
    """
    if bits <= 0 or bits & (bits - 1) or bits > (1 << 56):
        raise ValueError("bits must be a power of two no larger than 2**56")
    c = F.abs(F.col(user) if isinstance(user, str) else user)
    mask = bits - 1
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, ch: (h * F.lit(seed) + F.ascii(ch).cast("bigint")).bitwiseAND(F.lit(mask)),
    )
