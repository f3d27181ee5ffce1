"""Influence in the follow graph: being followed by influential users counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import run_dir
from eventlens.sources import stores

#: Passes between two looks at how much the scores still change.
STRIDE = 4


def author_influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``user_id``, ``followers`` and ``score`` of every user in ``edges`` (distinct ``follower``, ``followee``).

    Each user passes ``damping`` of their score on, in equal parts to those they follow; what is left, and the
    scores of users who follow nobody, go to all users alike. Scores add up to 1.

    What all users get alike only scales the result. So scores start at 1 and take in what followers pass
    on until nothing changes by more than ``tolerance``, and are divided by their sum at the end. Only sums per user are
    shuffled, so a celebrity is no large group; the scores are saved every few passes.
    """
    path = run_dir(edges.sparkSession, "influence")
    follows = edges.groupBy("follower").agg((damping / F.count("*")).alias("share"))
    shares = stores.replace(edges.join(follows, "follower"), f"{path}/shares")
    followed = stores.replace(shares.groupBy("followee").agg(F.count("*").alias("followers")), f"{path}/followed")
    scores = followed.select("followee", F.lit(1.0).alias("score"))

    def passed_on(scores: DataFrame) -> DataFrame:
        known = scores.select(F.col("followee").alias("follower"), "score")
        gained = F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))
        return shares.join(known, "follower", "left").groupBy("followee").agg((1 + gained).alias("score"))

    change = None
    while change is None or change > tolerance * (1 - damping):
        for _ in range(STRIDE - 1):
            scores = passed_on(scores)
        last = scores.withColumnRenamed("score", "before")
        scores = stores.replace(passed_on(scores).join(last, "followee"), f"{path}/scores")
        change = scores.agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores = scores.drop("before")

    users = shares.select(F.explode(F.array("follower", "followee")).alias("user_id")).distinct()
    found = users.join(followed.join(scores, "followee").withColumnRenamed("followee", "user_id"), "user_id", "left")
    found = stores.replace(found.select("user_id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"), F.coalesce("score", F.lit(1.0)).alias("score")), f"{path}/users")
    total = found.agg(F.sum("score")).first()[0]
    return found.withColumn("score", F.col("score") / F.lit(total))
