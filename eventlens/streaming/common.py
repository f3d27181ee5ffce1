"""Building blocks for the restartable streaming jobs.

* :func:`table_stream` -- a Parquet table (or a folder receiving files) as a
  stream, in micro-batches of some files or of some size.
* :func:`run` -- start a query with its checkpoint and run it until every
  available input is processed (``availableNow``); a later run with the same
  checkpoint resumes where this one stopped.
* Idempotent batch sinks for ``foreachBatch``: each micro-batch is written to
  its own ``_batch=<id>`` folder in overwrite mode, so a replayed batch
  rewrites the same files instead of adding rows. :func:`read_latest` reads
  such an *upsert log* back as a table holding, per key, the rows of the
  newest batch that touched it (merge on read).
* :func:`watermarked`, :func:`pane_windows` -- event time and windows:
  state is one row per (pane or window, key) and a window is final once the
  watermark passes its end.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.exprs import epoch_micros, floor_div, to_micros
from eventlens.session import path_exists

BATCH_COL = "_batch"
#: Files of a table that one micro-batch of a job reads together. Every micro-batch loads and saves all state
#: partitions, which takes longer than counting a small file. Larger ones hold more state in memory at once.
BATCH_SIZE = 128 << 20


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_stream(spark: SparkSession, path: str, schema=None, files_per_batch: int = 1, batch_size: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream, ``files_per_batch`` at a time, or as many as fit into ``batch_size`` bytes.

    ``path`` may be a folder (new files in it are picked up as they land) or
    a single file, which becomes a one-file stream.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", batch_size) if batch_size else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    exact = re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
    return reader.option("pathGlobFilter", exact).parquet(folder or ".")


def run(writer: DataStreamWriter, checkpoint: str, name: str | None = None, trigger: dict | None = None,
        timeout: float | None = None) -> None:
    """Run a query with its checkpoint.

    By default it processes all available input and stops (``availableNow``),
    which suits scheduled runs; ``trigger={"processingTime": "10 seconds"}``
    keeps it running, for ``timeout`` seconds when given. Either way a later
    run with the same checkpoint resumes where this one stopped."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    q = w.start()
    if timeout is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout):
        q.stop()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing a previous attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` (appended outputs)."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None, before: int | None = None) -> DataFrame:
    """An upsert log read as a table: per key, the rows of its newest batch.

    With ``before``, later batches do not count, so a batch that is repeated sees the same table as at first."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    w = Window.partitionBy(*keys)
    return df.withColumn("_newest", F.max(BATCH_COL).over(w)).where(F.col(BATCH_COL) == F.col("_newest")).drop(
        "_newest", BATCH_COL
    )


def lag(delay) -> str:
    """The watermark delay for which a row is late only if it is more than ``delay`` behind.

    Spark also drops rows that stand exactly at the watermark, hence the extra millisecond.
    """
    return f"{to_micros(delay) // 1000 + 1} milliseconds"


def watermarked(df: DataFrame, ts: str = "ts", delay="0 seconds") -> DataFrame:
    """Declare ``ts`` as event time; a row is late if it is more than ``delay`` behind the largest time seen."""
    return df.withWatermark(ts, lag(delay))


def _millis(span) -> str:
    return f"{to_micros(span) // 1000} milliseconds"


def pane_windows(events: DataFrame, keys: list[str], size, slide, partial: Column, combine: Callable[[str], Column], name: str,
                 ts: str = "ts", offset="0 seconds") -> DataFrame:
    """An aggregate per sliding window and key, as columns ``w``, the keys and ``name``.

    Events first meet in panes as long as the slide, and only closed panes, one row per key,
    are spread over the windows they lie in. So no event is copied, however many windows hold it. ``partial``
    aggregates the events of a pane and ``combine`` the panes' values. Windows start ``offset`` after the
    epoch's multiples of the slide, and close when the watermark, which ``events`` must carry, reaches their end.
    """
    if to_micros(size) % to_micros(slide):
        raise ValueError("the slide must divide the window size")
    shift = f"{to_micros(offset) % to_micros(slide) // 1000} milliseconds"
    panes = events.groupBy(F.window(ts, _millis(slide), startTime=shift).alias("pane"), *keys).agg(partial.alias(name))
    windows = F.window(F.window_time("pane"), _millis(size), _millis(slide), shift)
    return panes.groupBy(windows.alias("w"), *keys).agg(combine(name).alias(name))


def spread_to_window_ends(df: DataFrame, size, slide, ts: str = "ts", delay="0 seconds") -> tuple[DataFrame, Column]:
    """Sliding windows for streams without an upstream watermark: each event
    is spread to the ends of the windows holding it *before* the watermark,
    with ``window end - 1 ms`` as event time (``_et``) and a watermark of
    ``size + delay`` on it. Returns the frame and the grouping column, a
    one-slide tumbling window over ``_et`` whose ``end`` is the sliding
    window's end. Cheaper than ``F.window``'s expansion at large size/slide
    ratios; windows close when the event-time watermark passes their end
    (up to one slide later)."""
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    r = size_us // slide_us
    pane = floor_div(epoch_micros(ts), slide_us)
    spread = (
        df.withColumn("_end", F.explode(F.sequence(pane + 1, pane + r)))
        .withColumn("_et", F.timestamp_micros(F.col("_end") * F.lit(slide_us) - F.lit(1000)))
        .drop("_end")
    )
    wm = f"{(size_us + to_micros(delay)) // 1000 + 1} milliseconds"
    return spread.withWatermark("_et", wm), F.window("_et", f"{slide_us // 1000} milliseconds")
