"""Versioned wide-column cell tables as ordinary Spark tables.

A cell is ``(row_key, family, qualifier)``; each cell keeps versions
(``version`` is epoch milliseconds) with a ``value``. The table is a long
DataFrame ``row_key, family, qualifier, version, value``; writes sort it by
``row_key`` so Parquet statistics serve row-key range scans.

Mutations arrive as a log ``seq, row_key, family, qualifier, version, value,
op`` and are applied in bulk by :func:`apply_log`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.exprs import floor_div
from eventlens.operators.ranking import top_n
from eventlens.operators.sequence import running_max

CELL = ["row_key", "family", "qualifier"]
COLUMNS = [*CELL, "version", "value"]
#: Stands for "every version" in a delete without a version.
ALL_VERSIONS = 9_223_372_036_854_775_807
#: The place in a mutation log of what was stored before it.
BEFORE_ALL = -(1 << 62)
#: Rows of the mutation log per scan chunk (chunks keep a hot row key from
#: landing in a single task).
SEQ_CHUNK = 1 << 16


def _seq_chunk() -> Column:
    # Descending seq order, so the chunk index must grow as seq falls.
    return -floor_div(F.col("seq"), SEQ_CHUNK)


def apply_log(log: DataFrame, max_versions: int = 1) -> DataFrame:
    """Apply puts and deletes in ``seq`` order to an empty table.

    A put with every field set stores its value at ``(cell, version)``; a
    later put at the same place replaces it. A delete removes the versions at
    or before its version (all when null) of its cell, or of every cell of the
    row and family when its qualifier is null, but only versions stored before
    it. Each cell then keeps its ``max_versions`` highest versions.

    A put survives when its version is above every version named by a later
    delete that covers it: a running maximum over the log in descending
    ``seq`` order, per cell for column deletes and per row and family for
    family deletes, chunked by ``seq`` so one hot row key is spread out.
    """
    puts = log.where(
        (F.col("op") == "put")
        & F.col("row_key").isNotNull() & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
        & F.col("version").isNotNull() & F.col("value").isNotNull()
    )
    latest = puts.groupBy(*CELL, "version").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )
    deletes = log.where(
        (F.col("op") == "delete") & F.col("row_key").isNotNull() & F.col("family").isNotNull()
    ).select(*CELL, "seq", F.coalesce("version", F.lit(ALL_VERSIONS)).alias("_dv"))
    order = [F.col("seq").desc()]
    p = latest.select(*CELL, "version", "value", "seq", F.lit(None).cast("bigint").alias("_dv"))

    col_del = deletes.where(F.col("qualifier").isNotNull()).select(
        *CELL, F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("string").alias("value"), "seq", "_dv"
    )
    s1 = running_max(p.unionByName(col_del), CELL, order, F.col("_dv"), _seq_chunk(), "_cmax")
    s1 = s1.where(F.col("version").isNotNull())

    fam_del = deletes.where(F.col("qualifier").isNull()).select(
        "row_key", "family", F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("string").alias("value"),
        "seq", "_dv", F.lit(None).cast("bigint").alias("_cmax"),
    )
    s2 = running_max(
        s1.unionByName(fam_del), ["row_key", "family"], order, F.col("_dv"), _seq_chunk(), "_fmax"
    )
    covered = F.greatest("_cmax", "_fmax")
    alive = s2.where(F.col("version").isNotNull() & (covered.isNull() | (F.col("version") > covered)))
    kept = top_n(alive, CELL, [F.col("version").desc()], max_versions, "_rank")
    return kept.select(*COLUMNS)


def change_cells(cells: DataFrame, log: DataFrame, max_versions: int = 1) -> DataFrame:
    """Apply a mutation log, as for :func:`apply_log`, on top of existing ``cells``.

    Versions dropped earlier are never missed: they were below all versions kept, so a
    delete that reaches a kept version would have removed them too.
    """
    stored = cells.select(F.lit(BEFORE_ALL).alias("seq"), *COLUMNS, F.lit("put").alias("op"))
    return apply_log(stored.unionByName(log.select("seq", *COLUMNS, "op")), max_versions)


def retain_versions(cells: DataFrame, n: int) -> DataFrame:
    """Keep the newest ``n`` versions of every cell."""
    return top_n(cells, CELL, [F.col("version").desc()], n, "_rank").select(*COLUMNS)


def put_cells(cells: DataFrame, puts: DataFrame, max_versions: int = 1) -> DataFrame:
    """Add versions: ``puts`` (``row_key, family, qualifier, version, value``)
    are applied after the existing cells, replacing a value stored at the
    same cell and version; each cell then keeps ``max_versions`` versions."""
    old = cells.select(*COLUMNS).withColumn("_gen", F.lit(0))
    new = puts.select(*COLUMNS).where(
        F.col("row_key").isNotNull() & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
        & F.col("version").isNotNull() & F.col("value").isNotNull()
    ).withColumn("_gen", F.lit(1))
    merged = old.unionByName(new).groupBy(*CELL, "version").agg(F.max_by("value", "_gen").alias("value"))
    return retain_versions(merged, max_versions)


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove existing versions: each delete (``row_key, family, qualifier,
    version``) drops its cell's versions at or before ``version`` (all when
    null), or every cell of the row and family when ``qualifier`` is null.

    Deletes are first reduced to the highest version per cell and per row
    and family, so each cell meets at most one delete of each kind in two
    equi-joins; no cell is paired with many deletes."""
    upto = F.coalesce("version", F.lit(ALL_VERSIONS))
    per_cell = deletes.where(F.col("qualifier").isNotNull()).groupBy(*CELL).agg(F.max(upto).alias("_cell_upto"))
    per_family = deletes.where(F.col("qualifier").isNull()).groupBy("row_key", "family").agg(
        F.max(upto).alias("_family_upto")
    )
    j = cells.join(per_cell, CELL, "left").join(per_family, ["row_key", "family"], "left")
    covered = F.greatest("_cell_upto", "_family_upto")
    return j.where(covered.isNull() | (F.col("version") > covered)).select(*COLUMNS)


def get_cells(
    cells: DataFrame,
    keys: list[str] | DataFrame,
    family: str | None = None,
    qualifier: str | None = None,
    versions: int = 1,
) -> DataFrame:
    """Newest ``versions`` versions of the cells of the given row keys,
    optionally one family or one column."""
    if isinstance(keys, DataFrame):
        c = cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")).distinct(), "row_key", "left_semi")
    else:
        c = cells.where(F.col("row_key").isin(list(dict.fromkeys(keys))))
    if family is not None:
        c = c.where(F.col("family") == family)
    if qualifier is not None:
        c = c.where(F.col("qualifier") == qualifier)
    return top_n(c, CELL, [F.col("version").desc()], versions, "_rank").select(*COLUMNS)


def latest_cells(cells: DataFrame) -> DataFrame:
    return top_n(cells, CELL, [F.col("version").desc()], 1, "_rank").select(*COLUMNS)


def key_between(start: str | None, stop: str | None) -> Column:
    """The row key is in ``[start, stop)``, compared bytewise; None leaves a side open."""
    after = F.lit(True) if start is None else F.col("row_key") >= F.lit(start)
    return after if stop is None else after & (F.col("row_key") < F.lit(stop))


def key_contains(text: str) -> Column:
    """The row key contains ``text``, ignoring case."""
    return F.lower("row_key").contains(text.lower())


def scan_cells(cells: DataFrame, start: str | None = "1001", stop: str | None = "1003") -> DataFrame:
    """Latest version of each cell whose row key is in ``[start, stop)``,
    compared bytewise (``10010`` lies between ``1001`` and ``1002``)."""
    return latest_cells(cells.where(key_between(start, stop)))


def filter_row_keys(cells: DataFrame, text: str) -> DataFrame:
    """Latest cells whose row key contains ``text``, ignoring case."""
    return latest_cells(cells.where(key_contains(text)))


def copy_column(cells: DataFrame, qualifier: str = "name") -> DataFrame:
    """The latest cells of one qualifier, in any family, versions unchanged."""
    return latest_cells(cells.where(F.col("qualifier") == F.lit(qualifier)))


def import_lines(
    lines: DataFrame,
    at_ms: int,
    family: str = "info",
    columns: tuple[str, str] = ("name", "color"),
    order_col: str = "line_order",
) -> DataFrame:
    """Cells from tab-separated lines ``row_key<TAB>v1<TAB>v2``.

    A line with at least three fields and a non-empty row key gives the cells
    ``(row_key, family, columns[i], at_ms, v_i)``; for lines sharing a row key
    the one latest in ``order_col`` wins per cell.
    """
    f = lines.select(order_col, F.split("value", "\t").alias("_f"))
    f = f.where((F.size("_f") >= 3) & (F.get("_f", 0) != ""))
    cells = f.select(
        order_col,
        F.get("_f", 0).alias("row_key"),
        F.explode(
            F.array(
                F.struct(F.lit(columns[0]).alias("q"), F.get("_f", 1).alias("v")),
                F.struct(F.lit(columns[1]).alias("q"), F.get("_f", 2).alias("v")),
            )
        ).alias("_c"),
    )
    return cells.groupBy("row_key", F.col("_c.q").alias("qualifier")).agg(
        F.max_by("_c.v", order_col).alias("value")
    ).select("row_key", F.lit(family).alias("family"), "qualifier", F.lit(at_ms).cast("bigint").alias("version"), "value")


def write_cells(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a cell table sorted by row key (range-partitioned, then sorted
    within each file), so row-key filters skip files and row groups."""
    cells.repartitionByRange("row_key").sortWithinPartitions(*CELL, F.col("version").desc()).write.mode(
        mode
    ).parquet(path)


def create_cell_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    families: list[str],
    max_versions: int = 1,
    location: str | None = None,
) -> str:
    """Create a namespace and a cell table, both only if absent.

    At least one family is required; the families and the version limit are
    kept as table properties. Returns the qualified table name.
    """
    if not families:
        raise ValueError("a cell table needs at least one family")
    name = f"{namespace}.{table}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, family STRING, qualifier STRING, "
        f"version BIGINT, value STRING) USING parquet{loc} "
        f"TBLPROPERTIES ('families' = '{','.join(families)}', 'max_versions' = '{int(max_versions)}')"
    )
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
