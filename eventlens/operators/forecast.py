"""Forecasts of sensor temperatures from the daily cycle of each sensor."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Readings' worth of doubt about a cycle. Sensors with few readings are forecast closer to their mean.
DOUBT = 0.5


def _with_clock(readings: DataFrame) -> DataFrame:
    """Add the time of day as a point ``(x, y)`` on a circle."""
    angle = F.pmod(F.unix_seconds("ts"), F.lit(86_400)) * (2 * math.pi / 86_400)
    return readings.withColumns({"x": F.sin(angle), "y": F.cos(angle)})


def daily_cycles(readings: DataFrame) -> DataFrame:
    """The daily cycle of each sensor: ``id, level, along_x, along_y, highest``.

    A wave of one day is fitted to the temperatures by least squares. Its height and peak time are the sensor's
    own. The fit needs only means and covariances, which Spark adds up before it shuffles, so
    a sensor with very many readings costs no task more than others. ``highest`` is the highest temperature.
    """
    sums = _with_clock(readings).groupBy("id").agg(
        F.avg("temperature").alias("mean"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        (F.var_pop("x") + DOUBT / F.count("*")).alias("xx"), (F.var_pop("y") + DOUBT / F.count("*")).alias("yy"),
        F.covar_pop("x", "y").alias("xy"), F.covar_pop("x", "temperature").alias("xt"), F.covar_pop("y", "temperature").alias("yt"),
        F.max("temperature").alias("highest"),
    )
    fitted = sums.withColumns({
        "along_x": F.expr("(yy * xt - xy * yt) / (xx * yy - xy * xy)"),
        "along_y": F.expr("(xx * yt - xy * xt) / (xx * yy - xy * xy)"),
    })
    return fitted.select("id", F.expr("mean - along_x * mx - along_y * my").alias("level"), "along_x", "along_y", "highest")


def forecast(readings: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Readings from ``cutoff`` on beside their forecast: ``line_no, id, ts, temperature, predicted``.

    Only earlier readings are learned from; sensors without any are left out. By default the UTC day of the latest
    reading is forecast. Where temperatures are too large to fit a cycle, the highest one before the cutoff is the forecast.
    """
    start = F.lit(cutoff) if cutoff else F.lit(readings.agg(F.date_trunc("day", F.max("ts"))).first()[0]).cast("timestamp")
    cycles = daily_cycles(readings.where(F.col("ts") < start))
    later = _with_clock(readings.where(F.col("ts") >= start)).join(cycles, "id")
    fitted = F.expr("level + along_x * x + along_y * y")
    finite = F.abs(fitted) < F.lit(float("inf"))  # NaN counts as larger
    return later.select("line_no", "id", "ts", "temperature", F.when(finite, fitted).otherwise(F.col("highest")).alias("predicted"))
