"""Sequential walks over many small, independent groups.

Some detectors (failure bursts, rising-temperature timers) carry state from
one event to the next, so within a group they are a loop, not an expression.
The groups themselves are independent and small (they are cut at points
where the state is known to be empty). Calling Python once per group would
cost far more than the walk, so instead the rows are hash-partitioned by group,
sorted within each partition (a secondary sort), and each partition is walked
in one pass by ``mapInPandas``: Arrow batches in, one loop over the group
boundaries, Arrow batches out. A group that straddles two batches is carried
over to the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from eventlens.session import ship_package

Walker = Callable[[dict[str, np.ndarray]], list[tuple]]


def _boundaries(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def walk_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    walker: Walker,
    schema: str,
    out_columns: list[str],
) -> DataFrame:
    """Run ``walker`` over every group of ``keys``, rows in ``order``.

    ``walker`` receives a dict of NumPy arrays (``columns`` plus ``keys``) for
    one group and returns output tuples matching ``out_columns`` / ``schema``.
    """
    cols = list(dict.fromkeys([*keys, *order, *columns]))
    d = df.select(*cols).repartition(*keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            starts = _boundaries(pdf, keys)
            if len(starts) == 0:
                carry = None
                continue
            done = starts[-1]
            carry = pdf.iloc[done:].reset_index(drop=True)
            rows: list[tuple] = []
            arrays = {c: pdf[c].to_numpy() for c in cols}
            bounds = [*starts.tolist()]
            for a, b in zip(bounds[:-1], bounds[1:]):
                rows.extend(walker({c: v[a:b] for c, v in arrays.items()}))
            if rows:
                yield pd.DataFrame.from_records(rows, columns=out_columns)
        if carry is not None and len(carry):
            arrays = {c: carry[c].to_numpy() for c in cols}
            rows = walker(arrays)
            if rows:
                yield pd.DataFrame.from_records(rows, columns=out_columns)

    ship_package(df.sparkSession)
    return d.mapInPandas(run, schema)
