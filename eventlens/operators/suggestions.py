"""People to follow: those whom the people a user follows already follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n

#: Followers of one person that are handled in one task at most.
FANS = 10_000


def follow_suggestions(edges: DataFrame, n: int = 10, fans: int = FANS) -> DataFrame:
    """For every user the ``n`` people whom most of those they follow also follow: ``user_id, suggested, common, rnk``.

    ``edges`` are distinct pairs ``follower, followee``. Nobody is suggested to themselves or to someone who follows them
    already; ties go to the smaller id. The followers of a celebrity are cut into parts of about ``fans``, and
    each part meets the people whom the celebrity follows in a task of its own.
    """
    parts = edges.groupBy(F.col("followee").alias("via")).agg(F.ceil(F.count("*") / fans).cast("int").alias("parts")).where("parts > 1")
    first = edges.select(F.col("follower").alias("user_id"), F.col("followee").alias("via")).join(parts, "via", "left")
    first = first.select("user_id", "via", F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    second = edges.select(F.col("follower").alias("via"), F.col("followee").alias("suggested")).join(parts, "via", "left")
    second = second.select("via", "suggested", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    # A self-follow leads back to the same person, whom the user follows already.
    common = first.join(second, ["via", "part"]).where("user_id <> suggested").groupBy("user_id", "suggested").agg(F.count("*").alias("common"))
    known = edges.select(F.col("follower").alias("user_id"), F.col("followee").alias("suggested"))
    ranked = top_n(common.join(known, ["user_id", "suggested"], "left_anti"), ["user_id"], [F.col("common").desc(), F.col("suggested").asc()], n)
    return ranked.select("user_id", "suggested", "common", F.col("rnk").cast("int"))
