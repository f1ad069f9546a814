"""The sensor jobs run on the shared ``events`` table read as readings.

``id`` is ``sensor_<user_id>``, ``timestamp`` the UTC seconds of ``ts``,
``temperature`` the value; arrival order is event id, then ts, then value
(further columns only break exact ties deterministically).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import keyed, records, scan, windows
from sensorflow.plans import defaults
from sensorflow.plans.reference_sql import EVENT_READINGS_CTE, nan_min
from sensorflow.sources.tables import parts, read_table

EVENT_ORDER = ["seq", "ts", "temperature", "event_type", "props", "user_id"]


def _readings(spark: SparkSession, data_dir: str, deduplicate: bool = True) -> DataFrame:
    return records.events_as_readings(read_table(spark, data_dir, "events"), deduplicate)


def _sliced(spark: SparkSession, data_dir: str, slices: int | None) -> DataFrame:
    return scan.sliced(_readings(spark, data_dir), ["id"], EVENT_ORDER, slices or parts(spark, data_dir, "events"))


def events_sliding_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum per sensor over 15 s event-time windows sliding by 5 s."""
    readings = _readings(spark, data_dir, deduplicate=False)
    return windows.windowed_min(readings, defaults.WINDOW_SECONDS, defaults.SLIDE_SECONDS)


def events_rolling_reduce(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Rolling reduce per sensor in event order."""
    out = keyed.rolling_reduce(_sliced(spark, data_dir, slices), ["id"], EVENT_ORDER, step=defaults.REDUCE_STEP)
    return out.select("seq", "id", F.col("reduced_time").alias("timestamp"),
                      F.col("reduced_value").alias("temperature"))


def events_count_tumbling_min(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Minimum of every complete group of three readings per sensor."""
    return keyed.count_tumbling_min(_sliced(spark, data_dir, slices), ["id"], EVENT_ORDER, size=defaults.COUNT_WINDOW)


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
_EVENT_ORDER = "ORDER BY seq, ts, temperature, event_type, props, user_id"
_EVENT_RUNNING = f"(PARTITION BY id {_EVENT_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

EVENTS_SLIDING_MIN_SQL = EVENT_READINGS_CTE + f"""
SELECT id, ("timestamp" // 5 - k) * 5 AS window_start, ("timestamp" // 5 - k) * 5 + 15 AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM event_readings, range(3) t(k) GROUP BY ALL"""

EVENTS_ROLLING_REDUCE_SQL = EVENT_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id {_EVENT_ORDER}) AS n FROM event_readings)
SELECT seq, id, 5 * (n + 1) + min("timestamp" - 5 * greatest(n, 2)) OVER {_EVENT_RUNNING} AS "timestamp",
       sum(temperature) OVER {_EVENT_RUNNING} AS temperature
FROM numbered"""

EVENTS_COUNT_TUMBLING_MIN_SQL = EVENT_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id {_EVENT_ORDER}) AS n FROM event_readings)
SELECT id, (n - 1) // 3 AS window_no, {nan_min('temperature')} AS min_temperature
FROM numbered GROUP BY id, (n - 1) // 3 HAVING count(*) = 3"""
