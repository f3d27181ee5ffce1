"""Restartable streaming jobs.

Every job takes streaming DataFrame(s), an output folder and a checkpoint
folder, runs until all available input is processed, and can be started
again with the same folders to resume without losing or repeating results:

* append jobs write closed windows or final alerts with Spark's file sink,
  whose commit log makes the output exactly-once;
* update jobs write each micro-batch's changed rows to an idempotent upsert
  log (:func:`eventlens.streaming.common.write_batch`), read back newest
  batch per key;
* jobs with several outputs split each micro-batch in ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros
from eventlens.operators.cells import change_cells
from eventlens.operators.logins import FAIL
from eventlens.operators.messaging import delivery_figures
from eventlens.operators.orders import CREATE, PAY
from eventlens.operators.ranking import top_n
from eventlens.operators.sensors import merge_latest
from eventlens.operators.text import words
from eventlens.sources.connectors import jdbc_upsert
from eventlens.streaming import detectors as D
from eventlens.streaming.buckets import BUCKETS, change_table
from eventlens.streaming.common import lag, pane_windows, run, spread_to_window_ends, watermarked, write_batch
from eventlens.streaming.ordered import ordered_process
from eventlens.streaming.reports import Report, run_reporting
from eventlens.streaming.settling import bursts, followed_by, rocksdb_state, settled
from eventlens.streaming.sweeps import sliding_counts
from eventlens.streaming.toplists import rank_closed


DAY_US = 86_400_000_000


def _ms(col: str):
    return floor_div(epoch_micros(col), 1000)


def hot_items(views: DataFrame, output: str, checkpoint: str, size="1 hour", slide="5 minutes", n: int = 3,
              delay="0 seconds") -> None:
    """Top ``n`` items per sliding window, each window emitted once after it closes."""
    v = views.where(F.col("behavior") == "pv").select("seq", "item_id", "ts")

    def rank(batch: DataFrame, batch_id: int) -> None:
        rank_closed(batch, batch_id, f"{checkpoint}/counts", output, "item_id", size, slide, n, delay)

    run(v.writeStream.foreachBatch(rank), checkpoint)


def windowed_counts(events: DataFrame, keys: list[str], output: str, checkpoint: str, size, slide,
                    with_start: bool = False) -> None:
    """Counts per sliding window and key, each window appended once closed. ``events`` carries a watermark on ``ts``."""
    counts = sliding_counts(events, keys, size, slide)
    if with_start:
        start = F.timestamp_micros(epoch_micros("window_end") - F.lit(to_micros(size)))
        counts = counts.select(start.alias("window_start"), *counts.columns)
    with rocksdb_state(events.sparkSession):
        run(counts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def sensor_minima(readings: DataFrame, output: str, checkpoint: str, size="10 seconds", slide="5 seconds", offset="0 seconds",
                  delay="1 second") -> None:
    """Lowest temperature per sensor and sliding window, each window appended once closed; ``offset`` shifts the window starts."""
    lowest = pane_windows(watermarked(readings, "ts", delay), ["id"], size, slide, F.min("temperature"), F.min, "min_temp", offset=offset)
    out = lowest.select(F.col("w.end").alias("window_end"), "id", "min_temp")
    run(out.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def hot_urls(requests: DataFrame, counts_out: str, ranks_out: str, checkpoint: str, size="10 minutes",
             slide="5 seconds", n: int = 5, delay="1 second", lateness="60 seconds") -> None:
    """Top ``n`` URLs per sliding window, revised while late requests arrive.

    Counts are kept in update mode; every micro-batch upserts the changed
    counts and re-ranks the touched windows from the *stored* counts, so a
    revision ranks the complete, corrected window."""
    grace = f"{(to_micros(delay) + to_micros(lateness)) // 1000} milliseconds"
    spread, win = spread_to_window_ends(requests.select("url", "ts"), size, slide, "ts", grace)
    counts = spread.groupBy(win.alias("w"), "url").agg(F.count(F.lit(1)).alias("cnt"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(
            F.col("w.end").alias("window_end"), "url", "cnt",
            floor_div(epoch_micros(F.col("w.end")), DAY_US).alias("_day"),
            F.lit(batch_id).cast("bigint").alias("_batch"),
        ).persist()
        days = [r[0] for r in changed.select("_day").distinct().collect()]
        if not days:
            changed.unpersist()
            return
        # Changed counts land in (day, batch) folders; a replayed batch
        # replaces exactly its own folders.
        changed.repartition("_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_day", "_batch"
        ).parquet(counts_out)
        # Re-rank the touched windows from the stored counts of their days
        # only, so the work per batch does not grow with the stream's history.
        stored = spark.read.option("basePath", counts_out).parquet(*[f"{counts_out}/_day={x}" for x in days])
        touched = changed.select("window_end").distinct()
        latest = (
            stored.join(touched, "window_end", "left_semi")
            .groupBy("window_end", "url")
            .agg(F.max_by("cnt", "_batch").alias("cnt"))
        )
        r = top_n(latest, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
        write_batch(r.select("window_end", "url", "cnt", F.col("rnk").cast("int")), ranks_out, batch_id)
        changed.unpersist()

    run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def unique_visitors(views: DataFrame, output: str, checkpoint: str, size="1 hour", delay="0 seconds") -> None:
    """Distinct viewing users per tumbling window, refreshed every micro-batch
    (update mode into an upsert log)."""
    size_us = to_micros(size)
    v = views.where(F.col("behavior") == "pv").select(
        F.timestamp_micros((floor_div(epoch_micros("ts"), size_us) + 1) * F.lit(size_us)).alias("window_end"),
        "user_id",
    )
    wm = f"{(size_us + to_micros(delay)) // 1000 + 1} milliseconds"
    firsts = v.withWatermark("window_end", wm).dropDuplicates(["window_end", "user_id"])
    uv = firsts.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))
    run(uv.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, output, i)), checkpoint)


def word_count(docs: DataFrame, output: str, checkpoint: str, text_col: str = "text") -> None:
    """Running word totals, changed totals upserted after every micro-batch."""
    c = words(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    run(c.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, output, i)), checkpoint)


def login_failures(events: DataFrame, output: str, checkpoint: str, within="2 seconds", delay="5 seconds") -> None:
    """Adjacent failed logins per user in event-time order as the watermark allows."""
    e = events.select("seq", "user_id", "event_type", "ts").withWatermark("ts", lag(delay))
    e = e.withColumn("ts_ms", _ms("ts"))
    det = D.FailurePairs(to_micros(within) // 1000)
    alerts = ordered_process(
        e, ["user_id"], "ts_ms", "seq", ["event_type"], det,
        "user_id long, first_ms long, last_ms long, first_seq long, last_seq long",
    )
    out = alerts.select(
        "user_id", F.timestamp_millis("first_ms").alias("first_ts"), F.timestamp_millis("last_ms").alias("last_ts"),
        "first_seq", "last_seq",
    )
    run(out.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def login_bursts(events: DataFrame, output: str, checkpoint: str, within="2 seconds", min_count: int = 2, delay="5 seconds") -> None:
    """Periods of ``within``, opened by a failed login, with ``min_count`` failures and nothing else of that user."""
    found = settled(
        events, "user_id", "event_type", bursts(FAIL, to_micros(within), min_count),
        "user_id bigint, first_us bigint, last_us bigint, cnt bigint", delay,
    )
    out = found.select("user_id", F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("last_us").alias("last_ts"), "cnt")
    with rocksdb_state(events.sparkSession):
        run(out.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def order_timeouts(events: DataFrame, matched_out: str, timeouts_out: str, checkpoint: str, within="15 minutes", delay="0 seconds") -> None:
    """Each order creation with its payment less than ``within`` later, or as timed out: one output for each kind."""
    found = settled(
        events, "order_id", "event_type", followed_by(CREATE, PAY, to_micros(within)),
        "order_id bigint, create_seq bigint, create_us bigint, pay_us bigint", delay,
    )
    out = found.select(
        "order_id", "create_seq", F.timestamp_micros("create_us").alias("create_ts"), F.timestamp_micros("pay_us").alias("pay_ts"),
        F.when(F.col("pay_us").isNull(), "timeout").otherwise("matched").alias("status"),
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        write_batch(b.where("status = 'matched'"), matched_out, batch_id)
        write_batch(b.where("status = 'timeout'"), timeouts_out, batch_id)
        b.unpersist()

    with rocksdb_state(events.sparkSession):
        run(out.writeStream.outputMode("append").foreachBatch(split), checkpoint)


def sensor_alerts(readings: DataFrame, output: str, checkpoint: str, threshold: float = 10.0,
                  duration="10 seconds", delay="1 second", idle="1 day") -> None:
    """Jump and rising-temperature alerts in one job; idle sensors' state is dropped."""
    r = readings.withWatermark("ts", lag(delay)).withColumn("ts_ms", _ms("ts"))
    det = D.SensorAlerts(threshold, to_micros(duration) // 1000)
    alerts = ordered_process(
        r, ["id"], "ts_ms", "line_no", ["temperature"], det,
        "kind string, id string, ts_ms long, line_no long, previous double, current double",
        idle_ms=to_micros(idle) // 1000,
    )
    out = alerts.select("kind", "id", F.timestamp_millis("ts_ms").alias("ts"), "line_no", "previous", "current")
    run(out.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def order_status(events: DataFrame, output: str, checkpoint: str, timeout="15 minutes", horizon="15 minutes",
                 delay="0 seconds") -> None:
    """Settle each order once, a fixed horizon after its first event."""
    e = events.select("seq", "order_id", "event_type", "ts").withWatermark(
        "ts", lag(delay)
    ).withColumn("ts_ms", _ms("ts"))
    det = D.OrderSettlement(to_micros(timeout) // 1000, to_micros(horizon) // 1000)
    settled = ordered_process(
        e, ["order_id"], "ts_ms", "seq", ["event_type"], det,
        "order_id long, create_ms long, pay_ms long, status string",
    )
    out = settled.select(
        "order_id", F.timestamp_millis("create_ms").alias("create_ts"), F.timestamp_millis("pay_ms").alias("pay_ts"),
        "status",
    )
    run(out.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def ad_blacklist(clicks: DataFrame, main_out: str, side_out: str, checkpoint: str, cap: int = 100,
                 delay="0 seconds") -> None:
    """Daily per-user, per-ad cap: passing clicks to the main output and one
    warning per group to the side output, both from one job."""
    c = clicks.select("seq", "user_id", "ad_id", "province", "city", "ts").withWatermark(
        "ts", lag(delay)
    ).withColumn("ts_ms", _ms("ts")).withColumn("day", F.to_date("ts"))
    res = ordered_process(
        c, ["user_id", "ad_id", "day"], "ts_ms", "seq", ["province", "city"], D.ClickCap(cap),
        "kind string, seq long, user_id long, ad_id long, province string, city string, ts_ms long, day date",
        idle_ms=2 * 86_400_000,
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("ts", F.timestamp_millis("ts_ms")).persist()
        write_batch(b.where("kind = 'click'").select("seq", "user_id", "ad_id", "province", "city", "ts"), main_out, batch_id)
        write_batch(b.where("kind = 'warning'").select("user_id", "ad_id", "day", "ts", "seq"), side_out, batch_id)
        b.unpersist()

    run(res.writeStream.outputMode("append").foreachBatch(split), checkpoint)


def payment_reconcile(pays: DataFrame, receipts: DataFrame, matched_out: str, pays_out: str, receipts_out: str,
                      checkpoint: str, tolerance="5 seconds", delay="0 seconds") -> None:
    """Stream-stream reconciliation: a watermarked full outer join whose
    unmatched sides are emitted once both watermarks pass ``ts + tolerance``;
    matched pairs go to the main output, the two unmatched kinds to side
    outputs."""
    d = lag(delay)
    t = to_micros(tolerance) / 1_000_000
    p = (
        pays.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .select("seq", "order_id", "tx_id", F.col("ts").alias("pay_ts"))
        .withWatermark("pay_ts", d)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    r = (
        receipts.select(F.col("tx_id").alias("r_tx_id"), "pay_channel", F.col("ts").alias("receipt_ts"))
        .withWatermark("receipt_ts", d)
        .dropDuplicatesWithinWatermark(["r_tx_id", "pay_channel", "receipt_ts"])
    )
    cond = (p["tx_id"] == r["r_tx_id"]) & r["receipt_ts"].between(
        p["pay_ts"] - F.expr(f"INTERVAL '{t:.6f}' SECOND"), p["pay_ts"] + F.expr(f"INTERVAL '{t:.6f}' SECOND")
    )
    j = p.join(r, cond, "full_outer").select(
        F.coalesce("tx_id", "r_tx_id").alias("tx_id"), "order_id", "pay_ts", "pay_channel", "receipt_ts",
        F.when(F.col("seq").isNull(), F.lit("unmatched_receipt"))
        .when(F.col("receipt_ts").isNull(), F.lit("unmatched_pay"))
        .otherwise(F.lit("matched")).alias("status"),
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        write_batch(b.where("status = 'matched'"), matched_out, batch_id)
        write_batch(b.where("status = 'unmatched_pay'"), pays_out, batch_id)
        write_batch(b.where("status = 'unmatched_receipt'"), receipts_out, batch_id)
        b.unpersist()

    run(j.writeStream.outputMode("append").foreachBatch(split), checkpoint)


def land_messages(messages: DataFrame, output: str, checkpoint: str) -> None:
    """Append every message of the subscribed topics to an output table."""
    run(messages.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


__all__ = [
    "hot_items", "windowed_counts", "sensor_minima", "hot_urls", "unique_visitors", "word_count", "login_failures", "login_bursts", "order_timeouts",
    "sensor_alerts", "order_status", "ad_blacklist", "payment_reconcile", "land_messages",
]


CELLS = "row_key string, family string, qualifier string, version bigint, value string"
LATEST = "sensor string, temp double, ts timestamp, line_no bigint"


def cell_table(log: DataFrame, table: str, checkpoint: str, max_versions: int = 1, buckets: int = BUCKETS) -> None:
    """Apply puts and deletes to the bucketed cell table at ``table`` as they arrive, in ``seq`` order."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        change_table(batch, batch_id, table, "row_key", CELLS, lambda cells, changes: change_cells(cells, changes, max_versions), buckets)

    run(log.writeStream.foreachBatch(apply), checkpoint)


def sensor_latest(readings: DataFrame, table: str, checkpoint: str, buckets: int = BUCKETS) -> None:
    """Keep each sensor's latest reading in the bucketed table at ``table``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        change_table(batch.withColumn("sensor", F.col("id")), batch_id, table, "sensor", LATEST, merge_latest, buckets)

    run(readings.writeStream.foreachBatch(apply), checkpoint)


def sensor_latest_in_database(readings: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                              column_types: str = "SENSOR VARCHAR(64)") -> None:
    """Keep each sensor's latest reading in a database table with the columns ``SENSOR, TEMP, TS, LINE_NO``.

    One ``MERGE`` applies a whole micro-batch and never replaces a later reading, so repeating a batch changes nothing."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        new = merge_latest(batch.sparkSession.createDataFrame([], LATEST), batch).toDF("SENSOR", "TEMP", "TS", "LINE_NO")
        jdbc_upsert(batch.sparkSession, new, url, table, ["SENSOR"], properties, column_types, newer=["TS", "LINE_NO"])

    run(readings.writeStream.foreachBatch(apply), checkpoint)


def delivery_counts(sends: DataFrame, output: str, checkpoint: str, report: Report) -> None:
    """Succeeded and failed sends per topic and hour, kept up to date; ``report`` gets those of each micro-batch.

    No send is too late, so the state keeps one row per topic and hour."""
    def write(rows: DataFrame):
        counts = rows.groupBy("topic", F.window("ts", "1 hour").alias("w")).agg(*delivery_figures())
        out = counts.select("topic", F.col("w.end").alias("window_end"), "success", "error")
        return out.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, output, n))

    run_reporting(sends, delivery_figures(), report, write, checkpoint)
