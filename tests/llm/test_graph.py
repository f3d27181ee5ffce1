"""Connected components, with and without nodes that have very many links."""

from __future__ import annotations

import random

import pytest

from eventlens.llm.graph import components


def smallest_reachable(edges: list[tuple]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        left = [] if node in found else [node]
        while left:
            at = left.pop()
            if at not in found:
                found[at] = node
                left += near[at]
    return {n: root for n, root in found.items() if n != root}


@pytest.mark.parametrize("popular_nodes", [1, 5, 10_000])
def test_every_node_finds_the_smallest_it_can_reach(spark, popular_nodes):
    rng = random.Random(popular_nodes)
    star = [(50, n) for n in range(100, 180)] + [(179, 7)]
    chain = [(n, n + 1) for n in range(200, 215)]
    edges = star + chain + [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)] + [(50, 100), (1, 1), (None, 3), (4, None)]
    rng.shuffle(edges)
    got = components(spark.createDataFrame(edges, "x bigint, y bigint"), popular_nodes).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == smallest_reachable(edges)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0
