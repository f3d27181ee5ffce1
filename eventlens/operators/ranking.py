"""Top-N per group and the printable ranking report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    Ranks are never shared: the order must end in a unique tie-breaker. The
    filter on ``row_number`` lets Spark plan a per-partition group limit
    before the exchange, so at most ``n`` rows per group and task travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranking_report(
    ranked: DataFrame,
    line: Column,
    header: str = "时间：",
    rule: str = "=" * 40,
    group: str = "window_end",
    rank_col: str = "rnk",
) -> DataFrame:
    """One text block per window: a time header, one line per ranked row, a rule.

    ``line`` renders one ranked row. The header shows ``window_end`` minus one
    millisecond (the last instant inside the window) as
    ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC. Each window holds at most ``n`` rows,
    so collecting them per window is bounded by ``n``.
    """
    lines = ranked.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("t")))).alias("_l")
    )
    shown = F.date_format(F.col(group) - F.expr("INTERVAL 1 MILLISECOND"), "yyyy-MM-dd HH:mm:ss.SSS")
    body = F.array_join(F.transform("_l", lambda x: x["t"]), "\n")
    return lines.select(
        group,
        F.concat(F.lit(header), shown, F.lit("\n"), body, F.lit("\n"), F.lit(rule)).alias("report"),
    )
