"""Aggregate SQL jobs run against warehouse tables: a grouped sum and a
filtered row count stamped with the time it was taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.messaging import _at


def group_sum(df: DataFrame, key: str = "deptno", value: str = "sal", name: str = "total") -> DataFrame:
    """``SELECT key, SUM(value) FROM df GROUP BY key``: exact for decimals,
    nulls skipped, a null key forms its own group."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def count_as_of(df: DataFrame, predicate: Column, at=None) -> DataFrame:
    """One row ``cnt, at``: rows passing ``predicate`` (null counts as false)
    and the time the count was taken (``at``, default the current time)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("cnt")).select(
        "cnt", _at(at).alias("at")
    )
