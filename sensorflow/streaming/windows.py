"""Watermarked window aggregates on streams.

Event-time windows take time from the reading (seconds or milliseconds);
the watermark trails the largest event time seen by a fixed delay, a window
is emitted once (append mode) when the watermark passes its end, and a row
arriving after its window closed is dropped from that window while it still
counts in windows that are open.  Spark moves the watermark between
micro-batches, so a late row in the batch right after the closing one is
still accepted, and a window stays open until a later row moves the
watermark past it.

Processing-time windows stamp each row with an arrival time, by default the
micro-batch's clock (``current_timestamp``), and window on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.numbers import nan_min

# Spark timestamps hold microseconds: epoch seconds up to about year 294,000.
_MAX_SECONDS = 9_223_372_000_000


def event_time(time: Column, unit: str = "seconds") -> Column:
    """Event-time timestamp from an epoch number; null when out of range."""
    if unit in ("seconds", "s"):
        return F.when(F.abs(time) < F.lit(_MAX_SECONDS), F.timestamp_seconds(time))
    if unit in ("milliseconds", "ms", "millis"):
        return F.when(F.abs(time) < F.lit(_MAX_SECONDS * 1000), F.timestamp_millis(time))
    raise ValueError(f"unknown time unit {unit!r}")


def _bound(ts: Column, unit: str) -> Column:
    return F.unix_seconds(ts) if unit in ("seconds", "s") else F.unix_millis(ts)


def event_time_min(readings: DataFrame, size_seconds: int = 15, slide_seconds: int | None = 5,
                   delay: str = "1 second", unit: str = "seconds", key: str = "id",
                   time_col: str = "timestamp", value_col: str = "temperature") -> DataFrame:
    """Minimum per key over event-time windows, emitted when closed.

    ``delay`` is the watermark's out-of-order bound (``'0 seconds'`` for
    input assumed in time order).  Output: ``key, window_start, window_end``
    (in the input's unit) and ``min_temperature``.
    """
    stamped = readings.withColumn("event_time", event_time(F.col(time_col), unit)).where(
        F.col("event_time").isNotNull())
    size = f"{size_seconds} seconds"
    win = F.window("event_time", size, f"{slide_seconds} seconds") if slide_seconds else F.window("event_time", size)
    agg = (stamped.withWatermark("event_time", delay)
           .groupBy(F.col(key), win.alias("w"))
           .agg(nan_min(F.col(value_col)).alias("min_temperature")))
    return agg.select(key, _bound(F.col("w.start"), unit).alias("window_start"),
                      _bound(F.col("w.end"), unit).alias("window_end"), "min_temperature")


def processing_time_min(readings: DataFrame, size_seconds: int = 15, slide_seconds: int | None = None,
                        arrival: Column | None = None, key: str = "id",
                        value_col: str = "temperature") -> DataFrame:
    """Minimum per key over windows of arrival time.

    ``arrival`` defaults to the processing clock of each micro-batch.  The
    watermark has no delay: a window closes as soon as a later batch's clock
    passes its end.  Output: ``key, window_start, window_end`` (timestamps)
    and ``min_temperature``.
    """
    stamped = readings.withColumn("arrival", arrival if arrival is not None else F.current_timestamp())
    size = f"{size_seconds} seconds"
    win = F.window("arrival", size, f"{slide_seconds} seconds") if slide_seconds else F.window("arrival", size)
    agg = (stamped.withWatermark("arrival", "0 seconds")
           .groupBy(F.col(key), win.alias("w"))
           .agg(nan_min(F.col(value_col)).alias("min_temperature")))
    return agg.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "min_temperature")
