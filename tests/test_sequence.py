"""Chunked ordered scans equal plain window functions, null keys included."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import by_chunk, running_last, running_max, running_total, with_previous


def frame(spark):
    rnd = random.Random(5)
    rows = [
        (i, rnd.choice(["a", "b", None]), rnd.randint(0, 50), rnd.randint(0, 9), rnd.choice([None, 1.5, 2.0, 7.0]))
        for i in range(400)
    ]
    return spark.createDataFrame(rows, "id int, k string, t int, chunk_src int, v double")


def test_with_previous_equals_lag(spark):
    df = frame(spark)
    chunk = (F.col("t") / 10).cast("int")
    ours = with_previous(df, ["k"], ["t", "id"], ["v", "id"], chunk).select("id", "prev_v", "prev_id", "has_prev")
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = df.select(
        "id", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"),
        F.lag("id").over(w).isNotNull().alias("has_prev"),
    )
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, ref.collect()))


def test_running_scans_equal_windows(spark):
    df = frame(spark)
    chunk = (F.col("t") / 7).cast("int")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = running_total(df, ["k"], ["t", "id"], F.col("t"), chunk, "x").select("id", "x")
    assert Counter(map(tuple, tot.collect())) == Counter(map(tuple, df.select("id", F.sum("t").over(w)).collect()))
    mx = running_max(df, ["k"], ["t", "id"], F.col("v"), chunk, "x").select("id", "x")
    assert Counter(map(tuple, mx.collect())) == Counter(map(tuple, df.select("id", F.max("v").over(w)).collect()))
    last = running_last(df, ["k"], ["t", "id"], "v", chunk, "x").select("id", "x")
    ref = df.select("id", F.last("v", ignorenulls=True).over(w))
    assert Counter(map(tuple, last.collect())) == Counter(map(tuple, ref.collect()))


def test_running_last_excluding_current_row(spark):
    df = frame(spark)
    chunk = (F.col("t") / 5).cast("int")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    got = running_last(df, ["k"], ["t", "id"], "v", chunk, "x", include_current=False).select("id", "x")
    ref = df.select("id", F.last("v", ignorenulls=True).over(w))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, ref.collect()))


def test_running_total_shuffles_its_keys_once(spark):
    total = running_total(frame(spark), ["k"], ["t", "id"], None, (F.col("t") / 10).cast("int"))
    assert total.columns == ["id", "k", "t", "chunk_src", "v", "running"]
    plan = total._jdf.queryExecution().sparkPlan().toString().splitlines()
    scanned = next(line for line in plan[next(i for i, line in enumerate(plan) if "Window" in line) :] if "Project" in line)
    assert len(re.findall(r"\bk#", scanned)) == 1


def test_running_total_of_rows_placed_by_chunk_equals_window(spark):
    df = frame(spark).withColumn("t", F.when(F.col("t") > 3, F.col("t")))
    placed = by_chunk(df, (F.col("t") / 7).cast("int"))
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for value, expected in ((None, F.count(F.lit(1))), (F.col("id"), F.sum("id"))):
        total = running_total(placed, ["k"], ["t", "id"], value, None, "x")
        assert total.columns == [*df.columns, "x"]
        assert Counter(map(tuple, total.collect())) == Counter(map(tuple, df.select("*", expected.over(w)).collect()))
