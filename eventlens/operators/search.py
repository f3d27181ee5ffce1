"""Full-text search over posts from a stored word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n
from eventlens.sources.lines import from_rows

#: How fast further occurrences of a word stop adding to a post's score.
SATURATION = 1.2
#: How much of a post's length counts against it.
LENGTH_WEIGHT = 0.75


def words(text: str | Column) -> Column:
    """The lower-cased pieces of a text between spaces, tabs and line breaks."""
    return F.filter(F.split(F.lower(text), "[ \t\r\n]+"), lambda w: w != "")


def word_index(posts: DataFrame) -> DataFrame:
    """One row per word and post: ``occurrences`` of the word, ``length`` of the post in words.

    ``posts`` and ``mean_length``, the same in every row, describe the whole collection, posts without words included.
    Rows are sorted by word, so a search reads only the files and row groups that hold its words. A word
    found in many posts spreads over several files.
    """
    cut = posts.select("post_key", words("content").alias("words"))
    total = cut.agg(F.count("*").alias("posts"), F.avg(F.size("words")).alias("mean_length")).first()
    each = cut.select("post_key", F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = each.groupBy("word", "post_key", "length").agg(F.count("*").alias("occurrences"))
    described = counted.withColumns({"posts": F.lit(total.posts), "mean_length": F.lit(total.mean_length).cast("double")})
    return described.repartitionByRange("word", "post_key").sortWithinPartitions("word", "post_key")


def search(index: DataFrame, searches: list[str], n: int = 10) -> DataFrame:
    """The ``n`` posts that match each search text best: ``search, post_key, score, rnk``.

    Okapi BM25: rare words count more, repeated words less and less, and long posts need more of them. ``index``
    is the stored result of :func:`word_index`. Ties go to the smaller key.
    """
    asked = from_rows(index.sparkSession, [(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    found = index.where(F.col("word").isin(wanted))
    # Both broadcast tables hold words of the search texts only, whatever the number of posts.
    spread = found.groupBy("word").agg(F.count("*").alias("holders"))
    matches = found.join(F.broadcast(spread), "word").join(F.broadcast(asked), "word")
    rarity = F.log(1 + (F.col("posts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    weight = (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    scored = matches.groupBy("search", "post_key").agg(F.round(F.sum(rarity * weight), 9).alias("score"))
    ranked = top_n(scored, ["search"], [F.col("score").desc(), F.col("post_key").asc()], n)
    return ranked.select("search", "post_key", "score", F.col("rnk").cast("int"))
