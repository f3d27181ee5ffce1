"""Large tables that streams keep up to date, in buckets of their keys.

A micro-batch writes anew only the buckets that hold its keys, into a folder of its own. A
small index names the batch that wrote each bucket's present rows, and is replaced last. So readers
see the table before or after a batch, never in between, and a repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources import stores

BUCKET = "_bucket"
#: Buckets of a new table. Large tables need more: a change rewrites about one bucket per changed key.
BUCKETS = 64
_INDEX = "applied bigint, buckets int, written map<int,bigint>"


def _index(spark: SparkSession, path: str) -> tuple[int, int | None, dict[int, int]]:
    """The last batch applied, the number of buckets and, for each bucket with rows, the batch that wrote them."""
    stored = stores.current(spark, f"{path}/index")
    return (-1, None, {}) if stored is None else tuple(stored.first())


def _rows(spark: SparkSession, path: str, schema: str, written: dict[int, int]) -> DataFrame:
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/rows/_batch={n}/{BUCKET}={b}" for b, n in sorted(written.items())])


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` after the last batch applied; empty if there is none."""
    return _rows(spark, path, schema, _index(spark, path)[2])


def change_table(batch: DataFrame, batch_id: int, path: str, key: str, schema: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> None:
    """Apply one micro-batch to the table at ``path``, for use in ``foreachBatch``.

    ``merge`` gets the stored rows of all buckets in which ``key`` has changes, and the batch. It
    returns what these buckets hold from now on. The number of ``buckets`` is settled by a table's first batch.
    """
    spark = batch.sparkSession
    applied, count, written = _index(spark, path)
    if batch_id <= applied:
        return
    count = count or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    changed = {r[0] for r in batch.select(bucket).distinct().collect()}
    merged = merge(_rows(spark, path, schema, {b: n for b, n in written.items() if b in changed}), batch)
    folder = f"{path}/rows/_batch={batch_id}"
    # Small buckets share a task, and one with a very frequent key is split.
    spread = merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, key)
    spread.write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
    filled = spark.read.schema(f"{schema}, {BUCKET} int").parquet(folder).select(BUCKET).distinct().collect()
    written = {b: n for b, n in written.items() if b not in changed} | {r[0]: batch_id for r in filled}
    stores.replace(spark.createDataFrame([(batch_id, count, written)], _INDEX).coalesce(1), f"{path}/index")
