"""Raw-line ingestion: split, trim, validate and cast, with a quarantine.

Every parser returns two DataFrames over the same input, the typed good rows
and the bad rows with their identifying columns and raw text. Validation is
done with built-in expressions (regular expressions, ``try_cast``,
``try_to_timestamp``), so a malformed line never fails a task; it is routed to
the quarantine instead. :func:`ingest` writes the quarantine and, in strict
mode, fails the job when any line is bad.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import strip_ws

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Largest epoch second that still converts to a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


@dataclass
class Parsed:
    good: DataFrame
    bad: DataFrame


class BadInputError(ValueError):
    """Raised by strict ingestion when some input lines do not parse."""


def fields(value: str | Column, sep: str) -> Column:
    """Split text on a literal separator (adjacent separators give empty fields)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, re.escape(sep))


def _at(arr: str, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, trimmed; null when absent.

    Only the fields a parser reads are trimmed, with a code-generated
    ``btrim`` rather than a per-field regular expression."""
    return strip_ws(F.get(F.col(arr), i))


def _epoch_seconds_ok(text: Column) -> Column:
    n = text.try_cast("bigint")
    return text.rlike(INT_TEXT) & n.isNotNull() & n.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def parse_access_log(lines: DataFrame, id_col: str = "line_no", value_col: str = "value") -> Parsed:
    """Web-server log lines ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL``.

    Split on every single space (adjacent spaces give empty fields); fields 0,
    1, 3, 5 and 6 are ip, user, time, method and url, each trimmed. A line is
    good with at least 7 fields and a valid time (impossible dates such as
    month 13 are invalid, never rolled over).
    """
    f = lines.select(id_col, value_col, fields(value_col, " ").alias("_f"))
    ts = F.try_to_timestamp(_at("_f", 3), F.lit("dd/MM/yyyy:HH:mm:ss"))
    f = f.withColumn("_ts", F.when(F.size("_f") >= 7, ts))
    ok = F.col("_ts").isNotNull()
    good = f.where(ok).select(
        id_col,
        _at("_f", 0).alias("ip"),
        _at("_f", 1).alias("user_id"),
        F.col("_ts").alias("ts"),
        _at("_f", 5).alias("method"),
        _at("_f", 6).alias("url"),
    )
    bad = f.where(~ok).select(id_col, value_col)
    return Parsed(good, bad)


def parse_sensor_lines(lines: DataFrame, id_col: str = "line_no", value_col: str = "value") -> Parsed:
    """Reading lines ``ID, EPOCH_SECONDS, TEMPERATURE``.

    Split on commas and trim (tabs included). Good when there are at least
    three fields, the id is not empty, the time is an integer and the
    temperature a finite decimal number; later fields are ignored.
    """
    f = lines.select(id_col, value_col, fields(value_col, ",").alias("_f"))
    sid, sec, tmp = _at("_f", 0), _at("_f", 1), _at("_f", 2)
    temp = tmp.try_cast("double")
    ok = (
        (F.size("_f") >= 3)
        & (F.length(sid) > 0)
        & _epoch_seconds_ok(sec)
        & tmp.rlike(DECIMAL_TEXT)
        & temp.isNotNull()
        & ~F.isnan(temp)
        & (F.abs(temp) < F.lit(float("inf")))
    )
    f = f.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = f.where("_ok").select(
        id_col,
        sid.alias("id"),
        F.timestamp_seconds(sec.cast("bigint")).alias("ts"),
        tmp.cast("double").alias("temperature"),
    )
    bad = f.where(~F.col("_ok")).select(id_col, value_col)
    return Parsed(good, bad)


def parse_behavior_values(
    messages: DataFrame, id_cols: tuple[str, ...] = ("partition", "offset"), value_col: str = "value"
) -> Parsed:
    """Clickstream messages ``user,item,category,behavior,epoch_seconds``.

    Trimmed comma-separated fields; user and item must be 64-bit integers,
    the category a 32-bit integer and the time an integer.
    """
    f = messages.select(*id_cols, value_col, fields(value_col, ",").alias("_f"))
    u, i, c, b, t = (_at("_f", k) for k in range(5))
    ok = (
        (F.size("_f") >= 5)
        & u.rlike(INT_TEXT) & u.try_cast("bigint").isNotNull()
        & i.rlike(INT_TEXT) & i.try_cast("bigint").isNotNull()
        & c.rlike(INT_TEXT) & c.try_cast("int").isNotNull()
        & _epoch_seconds_ok(t)
    )
    f = f.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = f.where("_ok").select(
        *id_cols,
        u.cast("bigint").alias("user_id"),
        i.cast("bigint").alias("item_id"),
        c.cast("int").alias("category_id"),
        b.alias("behavior"),
        F.timestamp_seconds(t.cast("bigint")).alias("ts"),
    )
    bad = f.where(~F.col("_ok")).select(*id_cols, value_col)
    return Parsed(good, bad)


def ingest(parsed: Parsed, quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Finish an ingestion: fail in strict mode, else write the quarantine.

    Returns the good rows. In strict mode one bad row is enough to raise
    :class:`BadInputError`; only a single row is ever fetched to check.
    """
    if strict:
        sample = parsed.bad.limit(1).collect()
        if sample:
            raise BadInputError(f"bad input line: {sample[0].asDict()}")
    elif quarantine_path:
        parsed.bad.write.mode("overwrite").parquet(quarantine_path)
    return parsed.good
