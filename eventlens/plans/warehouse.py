"""Warehouse SQL jobs over tables reached through a configurable source
(catalog table, files or JDBC; see :func:`eventlens.sources.connectors.read_source`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import warehouse as W
from eventlens.sources.connectors import read_source


def group_sum(spark: SparkSession, source: dict, key: str = "deptno", value: str = "sal") -> DataFrame:
    """``SELECT deptno, SUM(sal) FROM emp GROUP BY deptno`` over the source table."""
    return W.group_sum(read_source(spark, source), key, value)


def count_as_of(spark: SparkSession, source: dict, column: str = "ds", above: int = -1, at=None) -> DataFrame:
    """``SELECT COUNT(*) FROM t WHERE ds > -1`` with the time of the count."""
    return W.count_as_of(read_source(spark, source), F.col(column) > F.lit(above), at)
