"""Connected components of an edge table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour, then
its smaller neighbours to the smallest of them, until every component is a star
around its smallest node. All steps are joins and aggregates over the edge table, and
each round is saved, so nothing is gathered on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import saved

#: Nodes whose many edges are not shuffled to one task.
POPULAR_NODES = 10_000


def _with_least(edges: DataFrame, least: DataFrame, popular: float) -> DataFrame:
    """``edges`` with the column ``least`` of their node ``a``.

    Nodes with over ``popular`` edges are few, so they are broadcast, and their edges stay where they are. The edges of all
    others are shuffled to their node.
    """
    few = F.broadcast(least.where(F.col("degree") > popular).select("a", "least"))
    rest = least.where(F.col("degree") <= popular).select("a", "least")
    return edges.join(few, "a").unionByName(edges.join(few, "a", "left_anti").join(rest, "a"))


def _to_smallest(edges: DataFrame, popular: float) -> DataFrame:
    """Link the larger neighbours of each node ``a`` to the smallest of ``a`` and its neighbours ``b``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("degree"))
    return _with_least(both.where("b > a"), least, popular).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _within_smaller(edges: DataFrame, popular: float) -> DataFrame:
    """Link each node ``a`` and its smaller neighbours ``b`` to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("degree"))
    others = _with_least(edges, least, popular).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others).distinct()


def components(edges: DataFrame, popular_nodes: int = POPULAR_NODES) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge, roots excepted.

    ``edges`` has two columns of one ordered type. Self-links, repeated edges
    and null ends are ignored. At most ``popular_nodes`` nodes are broadcast at a time.
    """
    a, b = edges.columns
    ordered = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = saved(ordered.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct(), "edges")
    mark = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = state
        # Either step handles at most two rows an edge, so at most ``popular_nodes`` nodes can have more than this.
        popular = 2 * state[0] / popular_nodes
        current = saved(_within_smaller(_to_smallest(current, popular), popular), "edges")
