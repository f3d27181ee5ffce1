"""Ordered scans per key that stay balanced when one key is huge.

A window function partitioned by a key sends all of that key's rows to one
task. When one user, sensor or word holds a large share of the data, that
task becomes the job. The scans here split each key's sequence into
*chunks* (a monotone function of the order, such as the hour of ``ts``),
scan every ``(key, chunk)`` partition independently, and fix up each chunk
with a carry computed from the much smaller per-chunk summaries:

* :func:`with_previous` -- the previous row's values (``lag``);
* :func:`running_total` -- a running sum or count (``sum ... ROWS UNBOUNDED
  PRECEDING``).

The carry table has one row per key and chunk, so its size is bounded by the
time span, not by the number of rows. The join back is on the same
``(key, chunk)`` columns the local scan was partitioned by, so the large side
is not shuffled again.

Where many rows are made from one, as words are from a text, :func:`by_chunk`
shuffles the small input before that; the totals of chunks are then all that
:func:`running_total` still has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros

CHUNK = "_chunk"
KEY = "_key"


def time_chunk(ts: str = "ts", length="1 hour") -> Column:
    """Chunk index of a timestamp: its epoch-aligned bucket of ``length``."""
    return floor_div(epoch_micros(ts), to_micros(length))


def _prepare(df: DataFrame, keys: list[str], chunk: Column) -> DataFrame:
    # One struct key: it compares nulls as equal, and the local scan and the
    # join back partition on exactly the same columns (no second shuffle).
    return df.withColumn(KEY, F.struct(*keys)).withColumn(CHUNK, chunk)


def _partitions(df: DataFrame) -> int:
    # Whole chunks fill partitions less evenly than single keys do. Four times as many partitions keep the largest task as small.
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    """``df`` with the column :data:`CHUNK`, and all rows of a chunk in one partition.

    :func:`running_total` needs no other shuffle of rows that are made from these and keep the column.
    """
    return df.withColumn(CHUNK, chunk).repartition(_partitions(df), CHUNK)


def _chunk_window(order) -> Window:
    return Window.partitionBy(KEY, CHUNK).orderBy(*order)


def _carry_back(local: DataFrame, summary: DataFrame, carry: Column) -> DataFrame:
    """Join each row with the carry computed over the earlier chunks of its key.

    ``summary`` has one row per key and chunk; ``carry`` is a window expression
    over it partitioned by key and ordered by chunk.
    """
    # A key's first chunk has no carry; most keys of a long tail have no other.
    c = summary.select(KEY, CHUNK, carry.alias("_carry")).where(F.col("_carry").isNotNull())
    return local.join(c, [KEY, CHUNK], "left")


def _last_flag(order) -> Column:
    return F.lead(F.lit(1)).over(_chunk_window(order)).isNull()


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the previous row of
    the same key in ``order`` (null on a key's first row), and ``has_prev``.

    ``order`` must be a total order within a key (end it with a unique
    column) and ``chunk`` must never decrease along it.
    """
    d = _prepare(df, keys, chunk)
    w = _chunk_window(order)
    local = d.select(
        "*",
        *[F.lag(v).over(w).alias(f"_lp_{v}") for v in values],
        F.row_number().over(w).alias("_rn"),
        _last_flag(order).alias("_is_last"),
    )
    # The whole row, so that both sides of the join need the same columns and
    # share one scan and one exchange.
    summary = local.where("_is_last").select(KEY, CHUNK, F.struct(*df.columns).alias("_last"))
    wc = Window.partitionBy(KEY).orderBy(CHUNK)
    j = _carry_back(local, summary, F.lag("_last").over(wc))
    first = F.col("_rn") == 1
    return j.select(
        *df.columns,
        *[
            F.when(first, F.col("_carry")[v]).otherwise(F.col(f"_lp_{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
        F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
    )


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | None,
    chunk: Column | None,
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and
    including this one in ``order`` (a running count when ``value`` is None).

    ``chunk`` is None for rows made from those of :func:`by_chunk`. Their chunk
    must depend on the first column of ``order`` alone, and be null where that is.
    """
    if chunk is None:
        return _total_in_place(df, keys, order, value, name)
    added = F.count(F.lit(1)) if value is None else F.sum("_v")
    # Rows carry their keys once, in the struct, as every column is shuffled and sorted.
    rest = [c for c in df.columns if c not in keys or c in order]
    d = _prepare(df, keys, chunk).select(KEY, CHUNK, *rest, *([] if value is None else [value.alias("_v")]))
    w = _chunk_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local", added.over(w))
    # Chunk totals by a map-side-combined hash aggregate: cheaper than a
    # second pass over the sorted scan.
    summary = d.groupBy(KEY, CHUNK).agg(added.alias("_tot"))
    wc = Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    j = _carry_back(local, summary, F.sum("_tot").over(wc))
    total = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0).cast(j.schema["_local"].dataType))
    return j.select(*[c if c in rest else F.col(KEY)[c].alias(c) for c in df.columns], total.alias(name))


def _total_in_place(df: DataFrame, keys: list[str], order: list[str], value: Column | None, name: str) -> DataFrame:
    columns = [c for c in df.columns if c != CHUNK]
    d = df if value is None else df.withColumn("_v", value)
    total = F.count(F.lit(1)) if value is None else F.sum("_v")
    # With the first place of each chunk, totals need the same columns of the input as the rows do, and share its shuffle.
    summary = d.groupBy(*keys, CHUNK).agg(total.alias("_tot"), F.min(order[0]).alias(order[0]))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # A join would shuffle all rows by key. Instead, what a chunk starts from is one more row, ahead of the others, and counted with them.
    carry = F.sum("_tot").over(earlier) - F.lit(1 if value is None else 0)
    carries = summary.select(*keys, CHUNK, order[0], carry.alias("_carry")).where(F.col("_carry").isNotNull())
    rows = d.unionByName(carries.repartition(_partitions(df), CHUNK), allowMissingColumns=True)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order[0], F.col("_carry").asc_nulls_last(), *order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.select("*", total.over(w).alias("_local"), F.first("_carry").over(w).alias("_before")).where(F.col("_carry").isNull())
    return scanned.select(*columns, (F.col("_local") + F.coalesce("_before", F.lit(0).cast(scanned.schema["_before"].dataType))).alias(name))


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    value: Column,
    chunk: Column,
    name: str = "running_max",
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` over the key's rows up to
    and including this one in ``order`` (null when there is none yet)."""
    d = _prepare(df, keys, chunk).withColumn("_v", value)
    w = _chunk_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local", F.max("_v").over(w))
    summary = d.groupBy(KEY, CHUNK).agg(F.max("_v").alias("_top"))
    wc = Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    j = _carry_back(local, summary, F.max("_top").over(wc))
    return j.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def running_last(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    chunk: Column,
    name: str = "last",
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` over the key's rows up to
    this one in ``order`` (an as-of lookup within the key); with
    ``include_current=False`` only strictly earlier rows count."""
    d = _prepare(df, keys, chunk)
    upto = _chunk_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _chunk_window(order).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_upto", F.last(value, ignorenulls=True).over(upto)).withColumn(
        "_is_last", _last_flag(order)
    )
    if not include_current:
        local = local.withColumn("_before", F.last(value, ignorenulls=True).over(before))
    # The whole row, for the same reason as in :func:`with_previous`.
    tail = F.when(F.col("_upto").isNotNull(), F.struct("_upto", *df.columns))
    summary = local.where("_is_last").select(KEY, CHUNK, tail.alias("_tail"))
    wc = Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    j = _carry_back(local, summary, F.last("_tail", ignorenulls=True).over(wc))
    mine = "_upto" if include_current else "_before"
    return j.select(*df.columns, F.coalesce(mine, "_carry._upto").alias(name))


__all__ = ["time_chunk", "by_chunk", "with_previous", "running_total", "running_max", "running_last"]
