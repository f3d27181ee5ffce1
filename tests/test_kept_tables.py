"""Tables that streams keep up to date: equal to their batch forms however the input is cut, also after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.operators import cells as C
from eventlens.operators.messaging import delivery_summary
from eventlens.plans import cells, streams
from eventlens.streaming import jobs as J
from eventlens.streaming.buckets import change_table, read_table
from tests.test_streaming import _copy_parts, rows, split_table


def in_two_runs(spark, parts: str, folder: str, job) -> None:
    """Run ``job(folder)`` when half of the files have arrived, and again when all have."""
    names = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    for some in (names[: len(names) // 2], names[len(names) // 2 :]):
        _copy_parts(spark, parts, some, folder)
        job(folder)


def test_cell_table_equals_the_batch_job(spark, odd_dir, tmp_path):
    parts = split_table(spark, f"{odd_dir}/cell_puts.parquet", "seq", 4)
    for versions in (2,):
        data = str(tmp_path / f"keep-{versions}")
        job = lambda _: streams.cell_table_stream(spark, data, f"{data}/work", versions)
        in_two_runs(spark, parts, f"{data}/cell_puts.parquet", job)
        assert rows(job(None)) == rows(cells.cell_table_apply(spark, odd_dir, versions))


def test_a_change_of_one_key_writes_one_bucket(spark, tmp_path):
    path, schema = str(tmp_path), "seq bigint, row_key string, family string, qualifier string, version bigint, value string, op string"
    merge = lambda old, log: C.change_cells(old, log)
    puts = spark.range(500).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("row_key"), F.lit("f").alias("family"),
                                   F.lit("q").alias("qualifier"), F.lit(5).cast("bigint").alias("version"), F.lit("v").alias("value"), F.lit("put").alias("op"))
    change_table(puts, 0, path, "row_key", J.CELLS, merge, buckets=16)
    assert len([f for f in os.listdir(f"{path}/rows/_batch=0") if f.startswith("_bucket")]) == 16
    delete = spark.createDataFrame([(500, "7", "f", None, None, None, "delete")], schema)
    for _ in range(2):  # the second time the batch is known and changes nothing
        change_table(delete, 1, path, "row_key", J.CELLS, merge)
        assert len([f for f in os.listdir(f"{path}/rows/_batch=1") if f.startswith("_bucket")]) == 1
        table = read_table(spark, path, J.CELLS)
        assert table.count() == 499 and table.where("row_key = '7'").count() == 0
    change_table(puts.withColumn("op", F.lit("delete")), 2, path, "row_key", J.CELLS, merge)
    assert read_table(spark, path, J.CELLS).count() == 0
    change_table(puts, 2, path, "row_key", J.CELLS, merge)
    assert read_table(spark, path, J.CELLS).count() == 0
    change_table(puts, 3, path, "row_key", J.CELLS, merge)
    assert read_table(spark, path, J.CELLS).count() == 500
