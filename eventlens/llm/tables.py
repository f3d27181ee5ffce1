"""Reading the document tables and saving intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import run_dir, ship_package

#: Texts can be long, so what a Python worker gets at a time is bounded by size, not by rows alone.
BATCH_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Work done once is not repeated when several later branches read it, a lost
    executor costs no recomputation, and Spark knows the table's true size when
    it chooses between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first of ``wanted_1``, ``wanted_2``, ... that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and bound the batches their Python code gets."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
