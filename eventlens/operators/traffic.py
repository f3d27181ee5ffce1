"""Shop-clickstream and web-log traffic: trending items and URLs, page views,
unique visitors (exact, bitmap and sketch), mean view time per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import bloom_bit, epoch_micros, floor_div, to_micros
from eventlens.operators.ranking import ranking_report, top_n
from eventlens.operators.sequence import running_last, time_chunk, with_previous
from eventlens.operators.windows import window_aggregate, window_counts

#: Text of the printed rankings: header label, item and URL line labels, and
#: the closing rules (40 and 31 '=' characters).
REPORT_HEADER = "时间："
ITEM_LINE = ("No", ":商品ID=", "浏览量=")
URL_LINE = ("No", ":URL=", "访问量=")
ITEM_RULE = "=" * 40
URL_RULE = "=" * 31


def views(behavior: DataFrame, kind: str = "pv") -> DataFrame:
    """Page views: rows whose behavior equals ``kind`` exactly, one per ``seq``.

    Redelivered rows share their ``seq`` and are identical, so a ``distinct``
    over the projected columns (``seq`` among them) keeps each event once; it
    is a hash aggregate with map-side de-duplication. The filter and the
    projection run before the exchange so only viewing rows travel.
    """
    return behavior.where(F.col("behavior") == F.lit(kind)).distinct()


def hot_items(
    behavior: DataFrame, size="1 hour", slide="5 minutes", n: int = 3, kind: str = "pv"
) -> DataFrame:
    """The ``n`` most viewed items of every sliding window.

    Ties in count go to the smaller item id. Returns
    ``window_end, item_id, cnt, rnk``.
    """
    v = views(behavior.select("seq", "item_id", "behavior", "ts"), kind)
    counts = window_counts(v, ["item_id"], size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "cnt", F.col("rnk").cast("int"))


def hot_items_by_category(
    behavior: DataFrame, size="1 hour", slide="5 minutes", n: int = 3, kind: str = "pv"
) -> DataFrame:
    """The ``n`` most viewed items of every category and sliding window.

    A view counts for the category on its own row; views without one form a
    group of their own. Ties in count go to the smaller item id. Returns
    ``window_end, category_id, item_id, cnt, rnk``.
    """
    v = views(behavior.select("seq", "category_id", "item_id", "behavior", "ts"), kind)
    counts = window_counts(v, ["category_id", "item_id"], size, slide)
    ranked = top_n(counts, ["window_end", "category_id"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "category_id", "item_id", "cnt", F.col("rnk").cast("int"))


def user_sessions(behavior: DataFrame, gap="30 minutes") -> DataFrame:
    """Visits of each user: runs of events with pauses of at most ``gap``.

    Every event carries the start of its visit, found by chunked scans, so a
    very active user is spread over many tasks. Events without a time form
    one visit without a start. Returns ``user_id, start_ts, end_ts, events,
    views, carts, favs, buys``.
    """
    order = ["ts", "seq"]
    events = behavior.select("seq", "user_id", "behavior", "ts").distinct()
    p = with_previous(events, ["user_id"], order, ["ts"], time_chunk())
    pause = epoch_micros("ts") - epoch_micros("prev_ts")
    starts = F.when(pause.isNull() | (pause > F.lit(to_micros(gap))), F.col("ts"))
    marked = p.select("seq", "user_id", "behavior", "ts", starts.alias("_start"))
    visits = running_last(marked, ["user_id"], order, "_start", time_chunk(), "start_ts")

    def count_of(kind: str):
        return F.count_if(F.col("behavior") == F.lit(kind))

    return visits.groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"), count_of("pv").alias("views"),
        count_of("cart").alias("carts"), count_of("fav").alias("favs"), count_of("buy").alias("buys"),
    )


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """Printable block per window for the rows of :func:`hot_items`."""
    line = F.concat(
        F.lit(ITEM_LINE[0]), F.col("rnk").cast("string"), F.lit(ITEM_LINE[1]),
        F.col("item_id").cast("string"), F.lit(ITEM_LINE[2]), F.col("cnt").cast("string"),
    )
    return ranking_report(ranked, line, REPORT_HEADER, ITEM_RULE)


def hot_urls(requests: DataFrame, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs of every sliding window.

    Every parsed request counts, whatever its method; ties go to the URL that
    is smaller in binary order. Returns ``window_end, url, cnt, rnk``.
    """
    counts = window_counts(requests.select("url", "ts"), ["url"], size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "url", "cnt", F.col("rnk").cast("int"))


def hot_urls_report(ranked: DataFrame) -> DataFrame:
    """Printable block per window for the rows of :func:`hot_urls`."""
    line = F.concat(
        F.lit(URL_LINE[0]), F.col("rnk").cast("string"), F.lit(URL_LINE[1]),
        F.col("url"), F.lit(URL_LINE[2]), F.col("cnt").cast("string"),
    )
    return ranking_report(ranked, line, REPORT_HEADER, URL_RULE)


def _hour_end(ts_col: str, size_us: int):
    return F.timestamp_micros((floor_div(epoch_micros(ts_col), size_us) + 1) * F.lit(size_us))


def page_views(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Views per tumbling window: ``window_end, pv``."""
    size_us = to_micros(size)
    v = views(behavior.select("seq", "behavior", "ts"))
    return v.groupBy(_hour_end("ts", size_us).alias("window_end")).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct viewing users per tumbling window: ``window_end, uv``.

    Repeated rows cannot change a distinct count, so no de-duplication by
    ``seq`` is needed; Spark plans the distinct as a partial aggregate on
    ``(window, user)`` before the exchange.
    """
    size_us = to_micros(size)
    v = behavior.where(F.col("behavior") == "pv").select(
        _hour_end("ts", size_us).alias("window_end"), "user_id"
    )
    return v.groupBy("window_end").agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_bitmap(
    behavior: DataFrame, size="1 hour", bits: int = 1 << 29, seed: int = 61
) -> DataFrame:
    """Visitors per window counted as set bits of a one-hash bitmap.

    Each user sets bit ``bloom_bit(user_id)``; the count is the number of
    distinct bits, which can only undercount. The bitmap is built with Spark's
    bitmap aggregates in 32,768-bit chunks per window, so no task ever holds
    more than one chunk per window and bucket.
    """
    size_us = to_micros(size)
    v = behavior.where(F.col("behavior") == "pv").select(
        _hour_end("ts", size_us).alias("window_end"), bloom_bit("user_id", bits, seed).alias("_bit")
    )
    chunks = v.groupBy("window_end", F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bm")
    )
    return chunks.groupBy("window_end").agg(
        F.sum(F.bitmap_count("_bm")).cast("bigint").alias("uv")
    )


#: Log2 of the registers of an hour's summary: at most 4 KB each, and estimates within about 1.6 %.
SKETCH_BITS = 12


def hourly_visitors(behavior: DataFrame) -> DataFrame:
    """A summary of each hour's viewing users, of bounded size: ``hour`` (since the epoch), ``visitors`` and ``last_seq``."""
    v = behavior.where(F.col("behavior") == "pv")
    hour = floor_div(epoch_micros("ts"), to_micros("1 hour")).alias("hour")
    return v.groupBy(hour).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"), F.max("seq").alias("last_seq"))


def merged_visitors(hours: DataFrame) -> DataFrame:
    """One summary for each hour; a user who is in several of them counts once."""
    return hours.groupBy("hour").agg(F.hll_union_agg("visitors").alias("visitors"), F.max("last_seq").alias("last_seq"))


def trailing_visitors(hours: DataFrame, spans: list[int]) -> DataFrame:
    """Estimated viewing users of the last ``span_hours`` at the end of each hour: ``window_end, span_hours, uv``.

    Every hour's summary is merged into those of the hours after it, as far as the longest span reaches."""
    spread = hours.select("hour", "visitors", F.explode(F.array(*map(F.lit, spans))).alias("span_hours"))
    spread = spread.select("span_hours", "visitors", F.explode(F.sequence(F.col("hour"), F.col("hour") + F.col("span_hours") - 1)).alias("hour"))
    merged = spread.join(hours.select("hour"), "hour", "left_semi").groupBy("hour", "span_hours").agg(F.hll_union_agg("visitors").alias("visitors"))
    end = F.timestamp_micros((F.col("hour") + 1) * F.lit(to_micros("1 hour")))
    return merged.select(end.alias("window_end"), "span_hours", F.hll_sketch_estimate("visitors").alias("uv"))


def unique_visitors_approx(behavior: DataFrame, size="1 hour", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewing users per window (HyperLogLog++).

    Memory per window is fixed by ``rsd`` whatever the number of users.
    """
    size_us = to_micros(size)
    v = behavior.where(F.col("behavior") == "pv").select(
        _hour_end("ts", size_us).alias("window_end"), "user_id"
    )
    return v.groupBy("window_end").agg(F.approx_count_distinct("user_id", rsd).alias("uv"))


def window_average(
    behavior: DataFrame, size="1 hour", slide="5 minutes", truncate: bool = False
) -> DataFrame:
    """Mean view time (epoch seconds) per item and sliding window.

    Returns ``window_end, item_id, cnt, avg_ts``; with ``truncate`` the mean
    is rounded toward zero to a whole second.
    """
    # Exact decimal sums: a popular item's micro-second sum overflows BIGINT.
    v = views(behavior.select("seq", "item_id", "behavior", "ts")).withColumn(
        "_us", epoch_micros("ts").cast("decimal(38,0)")
    )
    agg = window_aggregate(v, ["item_id"], size, slide, partial={"_sum_us": F.sum("_us")})
    mean = (F.col("_sum_us") / F.col("cnt")).cast("double") / F.lit(1_000_000.0)
    if truncate:
        mean = F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast("double")
    return agg.select("window_end", "item_id", F.col("cnt").cast("bigint"), mean.alias("avg_ts"))
