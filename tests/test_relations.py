"""Influence, shared baskets, trailing visitors and live inboxes against plain solutions of the same task."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventlens.operators.influence import author_influence
from eventlens.plans import streams
from eventlens.plans.traffic import active_users_trailing


@pytest.mark.parametrize("pairs", [
    [("a", "b")],
    [("a", "a"), ("b", "a")],
    [(str(a), str(a + 1)) for a in range(8)] + [("8", "0"), ("3", "0")],
    sorted({(f"u{random.Random(i).randrange(60)}", f"u{random.Random(-i).randrange(12)}") for i in range(1, 250)}),
])
def test_influence_solves_the_equations(spark, pairs):
    users = sorted({u for pair in pairs for u in pair})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passing = np.zeros((n, n))
    for follower, followee in pairs:
        passing[at[followee], at[follower]] = 1
    follows = passing.sum(axis=0)
    passing = np.where(follows > 0, passing / np.maximum(follows, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15 / n))
    found = author_influence(spark.createDataFrame(pairs, "follower string, followee string")).collect()
    assert {r.user_id: r.followers for r in found} == {u: sum(b == u for _, b in pairs) for u in users}
    assert all(abs(r.score - expected[at[r.user_id]]) < 0.001 * expected[at[r.user_id]] for r in found)


def test_no_edges_no_influence(spark):
    assert author_influence(spark.createDataFrame([], "follower string, followee string")).count() == 0


def test_trailing_visitors_from_two_loads(spark, sf_small, tmp_path):
    clicks = spark.read.parquet(f"{sf_small}/user_behavior.parquet")
    middle = clicks.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    clicks.where(F.col("seq") <= middle).write.parquet(f"{tmp_path}/half/user_behavior.parquet")
    active_users_trailing(spark, f"{tmp_path}/half", target=f"{tmp_path}/kept")
    found = active_users_trailing(spark, sf_small, spans=(1, 24, 168), target=f"{tmp_path}/kept").collect()
    views = {(int(r.ts.timestamp()) // 3600, r.user_id) for r in clicks.where("behavior = 'pv'").select("ts", "user_id").collect()}
    hours, errors = {h for h, _ in views}, []
    assert len(found) == 3 * len(hours)
    for r in found:
        end = int(r.window_end.timestamp()) // 3600
        exact = len({u for h, u in views if end - r.span_hours <= h < end})
        assert abs(r.uv - exact) <= max(1, 0.1 * exact)
        errors.append(abs(r.uv - exact) / exact)
    assert np.mean(errors) < 0.05
