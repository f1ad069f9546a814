"""Time windows: tumbling and sliding, on event time or arrival time.

Windows are epoch-aligned and half open, ``[start, start + size)``; a row
lies in every window whose start is a multiple of ``slide`` in
``(t - size, t]``.  Empty windows produce nothing.

Event time here is an integer count of seconds (or milliseconds) taken from
the reading, so windows are computed with integer arithmetic and any value
in bigint range works, including readings whose clock is wildly wrong.
Each row is expanded to its ``ceil(size / slide)`` windows.  With ``parts`` these
rows are dealt into so many parts by key and window, which spreads a hot sensor
over its windows and keeps a task's groups few, however many rows there are.
Without it they are grouped per input split first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.numbers import nan_min
from sensorflow.operators.scan import dealt

MIN_TEMPERATURE = "min_temperature"


def window_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of all windows holding integer time ``t``.

    Starts whose window bounds overflow bigint are left out.
    """
    base = F.try_subtract(t, F.pmod(t, F.lit(slide)))
    starts = [F.try_subtract(base, F.lit(i * slide)) for i in range(math.ceil(size / slide))]
    arr = F.array(*starts)
    return F.filter(arr, lambda s: F.coalesce(F.try_add(s, F.lit(size)) > t, F.lit(False)))


def assign_windows(df: DataFrame, time_col: str, size: int, slide: int | None = None,
                   start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Expand each row to one row per window it lies in."""
    slide = slide or size
    if size == slide:
        start = F.try_subtract(F.col(time_col), F.pmod(F.col(time_col), F.lit(size)))
        out = df.withColumn(start_col, start)
    else:
        out = df.withColumn(start_col, F.explode(window_starts(F.col(time_col), size, slide)))
    out = out.withColumn(end_col, F.try_add(F.col(start_col), F.lit(size)))
    return out.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())


def windowed_min(readings: DataFrame, size: int, slide: int | None = None,
                 key: str = "id", time_col: str = "timestamp",
                 value_col: str = "temperature", parts: int | None = None) -> DataFrame:
    """Minimum per key and integer-time window; NaN if any value is NaN.

    Output: ``key, window_start, window_end, min_temperature``.
    """
    win = assign_windows(readings.select(key, time_col, value_col), time_col, size, slide)
    return dealt(win, parts, key, "window_start").groupBy(key, "window_start", "window_end").agg(
        nan_min(F.col(value_col)).alias(MIN_TEMPERATURE))


def windowed_stats(readings: DataFrame, size: int, slide: int | None = None,
                   key: str = "id", time_col: str = "timestamp",
                   value_col: str = "temperature", parts: int | None = None) -> DataFrame:
    """Count, minimum and maximum per key and window (NaN-propagating)."""
    win = assign_windows(readings.select(key, time_col, value_col), time_col, size, slide)
    return dealt(win, parts, key, "window_start").groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        nan_min(F.col(value_col)).alias(MIN_TEMPERATURE),
        F.max(F.col(value_col)).alias("max_temperature"),
    )


def time_windowed_min(readings: DataFrame, time_col: str, size: str, slide: str | None = None,
                      key: str = "id", value_col: str = "temperature") -> DataFrame:
    """Minimum per key over windows of a timestamp column (e.g. arrival time).

    ``size`` and ``slide`` are interval strings such as ``'15 seconds'``.
    Output: ``key, window_start, window_end, min_temperature`` with
    timestamp bounds.
    """
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (readings.groupBy(key, w.alias("w"))
            .agg(nan_min(F.col(value_col)).alias(MIN_TEMPERATURE))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), MIN_TEMPERATURE))


def assign_event_time(readings: DataFrame, unit: str = "seconds", time_col: str = "timestamp",
                      out_col: str = "event_time") -> DataFrame:
    """Attach a timestamp column from an epoch number in seconds or milliseconds."""
    if unit in ("seconds", "s"):
        ts = F.timestamp_seconds(F.col(time_col))
    elif unit in ("milliseconds", "ms", "millis"):
        ts = F.timestamp_millis(F.col(time_col))
    else:
        raise ValueError(f"unknown time unit {unit!r}; use 'seconds' or 'milliseconds'")
    return readings.withColumn(out_col, ts)
