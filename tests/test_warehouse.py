"""Warehouse SQL jobs read through a configurable source, here an embedded
in-memory database reached over JDBC and a catalog table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventlens.plans import warehouse


def test_group_sum_through_jdbc(spark):
    emp = spark.createDataFrame(
        [(1, Decimal("10.05")), (1, Decimal("0.10")), (2, None), (None, Decimal("3.00"))], "deptno int, sal decimal(18,2)"
    )
    url = "jdbc:derby:memory:eventlens_emp;create=true"
    emp.write.jdbc(url, "EMP", mode="overwrite")
    got = warehouse.group_sum(spark, {"format": "jdbc", "url": url, "dbtable": "EMP"}, key="DEPTNO", value="SAL")
    rows = {r[0]: r[1] for r in got.collect()}
    assert rows == {1: Decimal("10.15"), 2: None, None: Decimal("3.00")}


def test_count_as_of_catalog_table(spark):
    spark.createDataFrame([(0,), (-1,), (None,), (3,)], "ds int").createOrReplaceTempView("dated_rows_test")
    at = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)
    r = warehouse.count_as_of(spark, {"table": "dated_rows_test"}, at=at).collect()[0]
    assert r.cnt == 2 and r.at == dt.datetime(2026, 5, 11)
    now = warehouse.count_as_of(spark, {"table": "dated_rows_test"}).select(F.col("at").isNotNull()).collect()[0][0]
    assert now
