"""Set operations over streams or tables of one shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_streams(*dfs: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, matched by column name
    (works for batch and streaming inputs alike)."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def label_and_merge(parts: dict[str, DataFrame], columns: list[str | Column], label: str = "status") -> DataFrame:
    """Map differently shaped inputs to one shape and tag each row with the
    name of its input: ``{"warning": high, "healthy": low}``."""
    return union_streams(*[df.select(*columns, F.lit(name).alias(label)) for name, df in parts.items()])
