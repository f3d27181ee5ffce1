"""Jobs over the mutation log of the versioned cell table (``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import cells as C
from eventlens.session import run_dir
from eventlens.sources.tables import load


def _applied(spark: SparkSession, data_dir: str, max_versions: int, wanted: Column | None = None) -> DataFrame:
    """The table that the mutation log gives, or only the ``wanted`` part of it.

    A change touches one row key and family, so the log can be filtered by
    these before it is applied, which reaches the scan.
    """
    log = load(spark, data_dir, "cell_puts")
    return C.apply_log(log if wanted is None else log.where(wanted), max_versions)


def _of_column(qualifier: str) -> Column:
    """Changes of one column; a delete without a qualifier covers every column."""
    return F.col("qualifier").isNull() | (F.col("qualifier") == F.lit(qualifier))


def cell_table_apply(
    spark: SparkSession, data_dir: str, max_versions: int = 1, target: str | None = None
) -> DataFrame:
    """Apply the mutation log and write the resulting table sorted by row key.

    The table is written to ``target`` (a new folder below the shared
    checkpoint folder by default) and read back, which also cuts the lineage
    for anything built on it.
    """
    path = target or run_dir(spark, "cells")
    C.write_cells(_applied(spark, data_dir, max_versions), path)
    return spark.read.parquet(path)


def cell_get(
    spark: SparkSession, data_dir: str, keys=("1001",), family=None, qualifier=None, versions: int = 1
) -> DataFrame:
    """Newest versions of the cells of given row keys (table keeps 3 versions)."""
    wanted = F.col("row_key").isin(list(keys))
    if family is not None:
        wanted &= F.col("family") == F.lit(family)
    if qualifier is not None:
        wanted &= _of_column(qualifier)
    return C.get_cells(_applied(spark, data_dir, 3, wanted), list(keys), family, qualifier, versions)


def cell_scan(spark: SparkSession, data_dir: str, start="1001", stop="1003") -> DataFrame:
    """Latest cells with row key in ``[start, stop)``, compared bytewise."""
    return C.scan_cells(_applied(spark, data_dir, 1, C.key_between(start, stop)), start, stop)


def cell_row_filter(spark: SparkSession, data_dir: str, text: str = "100") -> DataFrame:
    """Latest cells whose row key contains ``text``, ignoring case."""
    return C.filter_row_keys(_applied(spark, data_dir, 1, C.key_contains(text)), text)


def cell_copy_column(
    spark: SparkSession, data_dir: str, qualifier: str = "name", target: str | None = None
) -> DataFrame:
    """Copy the latest cells of one qualifier into a second cell table."""
    path = target or run_dir(spark, "cells_copy")
    C.write_cells(C.copy_column(_applied(spark, data_dir, 1, _of_column(qualifier)), qualifier), path)
    return spark.read.parquet(path)


def cell_table_ddl(
    spark: SparkSession, data_dir: str, namespace: str = "eventlens_cells", table: str = "cells",
    families=("info", "stats"), max_versions: int = 3,
) -> DataFrame:
    """Create a namespace and cell table, load the applied log into it, check
    that it exists, drop it, and report each step; every step is idempotent
    (creating twice or dropping a missing table changes nothing)."""
    location = run_dir(spark, "cell_table")
    name = C.create_cell_table(spark, namespace, table, list(families), max_versions, location)
    again = C.create_cell_table(spark, namespace, table, list(families), max_versions, location)
    exists_after_create = C.table_exists(spark, name)
    cells = _applied(spark, data_dir, max_versions)
    cells.write.mode("overwrite").insertInto(name)
    loaded = spark.table(name).count()
    C.drop_table(spark, name)
    C.drop_table(spark, name)
    exists_after_drop = C.table_exists(spark, name)
    rows = [
        ("create", name, exists_after_create and again == name, 0),
        ("load", name, loaded > 0, loaded),
        ("drop", name, not exists_after_drop, 0),
    ]
    return spark.createDataFrame(rows, "step string, table string, ok boolean, cells bigint").withColumn(
        "families", F.lit(",".join(families))
    ).withColumn("max_versions", F.lit(max_versions))
