"""Jobs over the reading topic (``sensor_topic``).

Every job reads the topic's records, decodes values as UTF-8, validates
them as reading lines and counts a redelivered record (same partition and
offset) once.  Jobs whose answer cannot change when a record is seen twice
(minimum, maximum, latest, distinct) skip the deduplication shuffle.
Arrival order is the record timestamp, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.numbers import java_double_text
from sensorflow.functions.numbers import nan_min as nan_min_of
from sensorflow.functions.readings import is_high, route_label
from sensorflow.operators import keyed, records, scan, windows
from sensorflow.operators.records import TOPIC_ARRIVAL_ORDER
from sensorflow.plans import common, defaults
from sensorflow.plans.common import SENSOR
from sensorflow.plans.reference_sql import TOPIC_READINGS_CTE, nan_min

READING_COLUMNS = ["partition", "offset", "id", "timestamp", "temperature"]


def parse_topic_readings(spark: SparkSession, data_dir: str, reject_malformed: bool = False) -> DataFrame:
    """Typed readings, one per valid distinct record.

    With ``reject_malformed`` the job fails on the first malformed record
    instead of setting it aside (see ``quarantine_report``).
    """
    if not reject_malformed:
        return common.topic_readings(spark, data_dir).select(*READING_COLUMNS)
    parsed = records.with_parsed(records.topic_lines(common.topic(spark, data_dir)))
    checked = parsed.withColumn("_check", F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed record: "), F.col("reason"))))).where(F.col("_check").isNull())
    return records.dedupe(checked, records.TOPIC_POSITION, common.topic_parts(spark, data_dir)).select(*READING_COLUMNS)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records with the first rule they break."""
    return records.topic_quarantine(common.topic(spark, data_dir))


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies received per record position, valid or not."""
    return (common.topic(spark, data_dir).groupBy("partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies")))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption audit per topic partition."""
    per_record = common.topic(spark, data_dir).groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
    )
    return per_record.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("redelivered"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
        F.sum("_null").cast("bigint").alias("null_values"),
    )


def rolling_sum(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Running temperature sum per sensor in arrival order, with the
    sensor's first timestamp."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    out = keyed.rolling_sum(rows, SENSOR, TOPIC_ARRIVAL_ORDER)
    return out.select("partition", "offset", "id", F.col("first_time").alias("timestamp"),
                      F.col("sum_value").alias("temperature"))


def rolling_reduce_topic(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per sensor, fold each reading into the previous result: earlier
    timestamp plus five, temperatures summed."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    out = keyed.rolling_reduce(rows, SENSOR, TOPIC_ARRIVAL_ORDER, step=defaults.REDUCE_STEP)
    return out.select("partition", "offset", "id", F.col("reduced_time").alias("timestamp"),
                      F.col("reduced_value").alias("temperature"))


def count_tumbling_min(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Minimum of every complete group of three readings per sensor."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    return keyed.count_tumbling_min(rows, SENSOR, TOPIC_ARRIVAL_ORDER, size=defaults.COUNT_WINDOW,
                                    parts=common.topic_parts(spark, data_dir))


def count_sliding_min(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per reading, the minimum over it and the sensor's two previous readings."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    out = keyed.count_sliding_min(rows, SENSOR, TOPIC_ARRIVAL_ORDER, size=defaults.COUNT_WINDOW)
    return out.select("partition", "offset", "id", "min_temperature")


def route_transitions(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Readings whose route differs from the sensor's previous reading's route."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    rows = rows.withColumn("route", route_label(F.col("temperature"), defaults.HIGH_THRESHOLD))
    out = keyed.previous_value(rows, SENSOR, TOPIC_ARRIVAL_ORDER, "route", "from_route")
    return out.where(F.col("from_route").isNotNull() & (F.col("from_route") != F.col("route"))).select(
        "partition", "offset", "id", "timestamp", "from_route", F.col("route").alias("to_route"))


def late_reading_counts(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per sensor: readings, and readings behind the sensor's own
    one-second out-of-order bound."""
    rows = common.sliced_topic_readings(spark, data_dir, slices)
    flagged = keyed.late_flags(rows, SENSOR, TOPIC_ARRIVAL_ORDER,
                               delay=defaults.WATERMARK_DELAY_SECONDS)
    return flagged.groupBy("id").agg(F.count(F.lit(1)).alias("readings"),
                                     F.sum(F.col("late").cast("bigint")).alias("late"))


def late_reading_drop(spark: SparkSession, data_dir: str, clock_ahead: int | None = 3600,
                      slices: int | None = None) -> DataFrame:
    """Per sensor and sliding window: readings kept and dropped, and the minimum of those kept.

    A reading is dropped from a window that the watermark had closed when it arrived, and
    still counts in the open ones.  The watermark trails the greatest event time among
    all records that arrived earlier by one second.  A reading dated more than
    ``clock_ahead`` seconds after its own arrival comes from a wrong clock; it doesn't move
    the watermark, which would otherwise drop everything after it (``None``: it does).
    """
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    arrived = F.unix_seconds("arrived")
    plausible = F.lit(True) if clock_ahead is None else F.col("timestamp") <= arrived + clock_ahead
    timed = readings.withColumn("_moves_to", F.when(plausible, F.col("timestamp")))
    ordered = scan.sliced(timed, [], TOPIC_ARRIVAL_ORDER, slices or common.topic_parts(spark, data_dir), distinct=True)
    seen = keyed.greatest_before(ordered, [], TOPIC_ARRIVAL_ORDER, "_moves_to", "_seen")
    placed = windows.assign_windows(seen, "timestamp", defaults.WINDOW_SECONDS, defaults.SLIDE_SECONDS)
    late = F.coalesce(F.col("window_end") <= F.col("_seen") - defaults.WATERMARK_DELAY_SECONDS, F.lit(False))
    return placed.groupBy("id", "window_start", "window_end").agg(
        F.count(F.when(~late, 1)).alias("kept"), F.count(F.when(late, 1)).alias("dropped"),
        nan_min_of(F.when(~late, F.col("temperature"))).alias("min_temperature"))


def event_time_sliding_min(spark: SparkSession, data_dir: str, size: int = defaults.WINDOW_SECONDS,
                           slide: int = defaults.SLIDE_SECONDS) -> DataFrame:
    """Minimum per sensor over 15 s event-time windows sliding by 5 s."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    return windows.windowed_min(readings, size, slide, parts=common.topic_parts(spark, data_dir))


def event_time_tumbling_min(spark: SparkSession, data_dir: str, size: int = defaults.WINDOW_SECONDS) -> DataFrame:
    """Minimum per sensor in 15 s tumbling event-time windows."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    return windows.windowed_min(readings, size, size, parts=common.topic_parts(spark, data_dir))


def event_time_sliding_stats(spark: SparkSession, data_dir: str, size: int = defaults.WINDOW_SECONDS,
                             slide: int = defaults.SLIDE_SECONDS) -> DataFrame:
    """Count, minimum and maximum per sensor and sliding event-time window."""
    readings = common.topic_readings(spark, data_dir)
    return windows.windowed_stats(readings, size, slide, parts=common.topic_parts(spark, data_dir))


def processing_tumbling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum per sensor in 15 s tumbling windows of arrival time."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    return windows.time_windowed_min(readings, "arrived", f"{defaults.WINDOW_SECONDS} seconds")


def processing_sliding_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum per sensor over 15 s arrival-time windows starting every 5 s."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    return windows.time_windowed_min(readings, "arrived", f"{defaults.WINDOW_SECONDS} seconds",
                                     f"{defaults.SLIDE_SECONDS} seconds")


def approx_distinct_sensors_per_window(spark: SparkSession, data_dir: str,
                                       size: int = defaults.WINDOW_SECONDS, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sensors per 15 s event-time window.

    Each window keeps a mergeable HLL sketch (exact while small, about 0.8%
    standard error at ``lg_k = 14`` once large), built map-side and merged
    after the shuffle, so memory per window is bounded however many
    readings or sensors it holds.
    """
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    win = windows.assign_windows(readings.select("id", "timestamp"), "timestamp", size, size)
    return win.groupBy("window_start", "window_end").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("id")), lg_k)).alias("sensors"))


def readings_summary_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor totals: counts, finite temperature range and mean, first
    and last event time."""
    readings = common.topic_readings(spark, data_dir)
    t = F.col("temperature")
    finite = F.when(~F.isnan(t) & (F.abs(t) != F.lit(float("inf"))), t)
    return readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(finite.isNull(), F.lit(1))).alias("nonfinite_readings"),
        F.min(finite).alias("min_temperature"),
        F.max(finite).alias("max_temperature"),
        F.avg(finite).alias("mean_temperature"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def route_counts_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings routed high and low."""
    readings = common.topic_readings(spark, data_dir)
    high = is_high(F.col("temperature"), defaults.HIGH_THRESHOLD)
    return readings.groupBy("id").agg(
        F.count(F.when(high, F.lit(1))).alias("high"),
        F.count(F.when(~high, F.lit(1))).alias("low"),
    )


def latest_reading_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the reading with the greatest event time; ties go to the
    last arrival."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    rank = F.struct("timestamp", "arrived", "partition", "offset")
    best = F.max_by(F.struct("timestamp", "temperature", "partition", "offset"), rank)
    return readings.groupBy("id").agg(best.alias("b")).select(
        "id", "b.timestamp", "b.temperature", "b.partition", "b.offset")


def arrival_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: seconds from event time to arrival (min, max, mean)."""
    readings = common.topic_readings(spark, data_dir)
    lag = F.unix_micros(F.col("arrived")) / F.lit(1_000_000.0) - F.col("timestamp").cast("double")
    return readings.withColumn("_lag", lag).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_lag").alias("min_lag"),
        F.max("_lag").alias("max_lag"),
        F.avg("_lag").alias("mean_lag"),
    )


def republish_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing messages: every valid reading's temperature as JVM text,
    no key, after routing high and low and merging the routes again."""
    readings = common.topic_readings(spark, data_dir)
    high = readings.where(is_high(F.col("temperature"), defaults.HIGH_THRESHOLD))
    low = readings.where(~is_high(F.col("temperature"), defaults.HIGH_THRESHOLD))
    merged = high.unionByName(low)
    return merged.select("partition", "offset", java_double_text(F.col("temperature")).alias("value"))


def high_temperatures_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing messages for high readings only."""
    readings = common.topic_readings(spark, data_dir)
    return readings.where(is_high(F.col("temperature"), defaults.HIGH_THRESHOLD)).select(
        "partition", "offset", java_double_text(F.col("temperature")).alias("value"))


def readings_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per valid reading, every field as text."""
    readings = common.topic_readings(spark, data_dir)
    return readings.select(
        "partition", "offset",
        F.lit(defaults.INDEX_NAME).alias("index"),
        F.lit(defaults.DOC_TYPE).alias("doc_type"),
        F.col("id").alias("sensor_id"),
        F.col("timestamp").cast("string").alias("timestamp"),
        java_double_text(F.col("temperature")).alias("temperature"),
    )


def archive_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record's value as text with its position and arrival."""
    return records.dedupe(records.topic_lines(common.topic(spark, data_dir)), records.TOPIC_POSITION,
                          common.topic_parts(spark, data_dir)).select(
        "partition", "offset", "arrived", F.col("line").alias("value"))


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
_ARRIVAL = 'ORDER BY arrived, partition, "offset"'
_RUNNING = f"(PARTITION BY id {_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

PARSE_TOPIC_READINGS_SQL = TOPIC_READINGS_CTE + """
SELECT partition, "offset", id, "timestamp", temperature FROM topic_readings"""

QUARANTINE_REPORT_SQL = TOPIC_READINGS_CTE + """
SELECT partition, "offset", line AS value, reason FROM topic_classified WHERE reason IS NOT NULL"""

DEDUPE_TOPIC_RECORDS_SQL = """
SELECT partition, "offset", count(*) AS copies FROM sensor_topic GROUP BY partition, "offset\""""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT partition, count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS null_values
FROM sensor_topic GROUP BY partition"""

ROLLING_SUM_SQL = TOPIC_READINGS_CTE + f"""
SELECT partition, "offset", id, first_value("timestamp") OVER {_RUNNING} AS "timestamp",
       sum(temperature) OVER {_RUNNING} AS temperature
FROM topic_readings"""

ROLLING_REDUCE_TOPIC_SQL = TOPIC_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id {_ARRIVAL}) AS n FROM topic_readings)
SELECT partition, "offset", id,
       5 * (n + 1) + min("timestamp" - 5 * greatest(n, 2)) OVER {_RUNNING} AS "timestamp",
       sum(temperature) OVER {_RUNNING} AS temperature
FROM numbered"""

COUNT_TUMBLING_MIN_SQL = TOPIC_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id {_ARRIVAL}) AS n FROM topic_readings)
SELECT id, (n - 1) // 3 AS window_no, {nan_min('temperature')} AS min_temperature
FROM numbered GROUP BY id, (n - 1) // 3 HAVING count(*) = 3"""

COUNT_SLIDING_MIN_SQL = TOPIC_READINGS_CTE + f"""
SELECT partition, "offset", id,
       {nan_min('temperature', f' OVER (PARTITION BY id {_ARRIVAL} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')}
         AS min_temperature
FROM topic_readings"""

ROUTE_TRANSITIONS_SQL = TOPIC_READINGS_CTE + f""",
routed AS (
  SELECT *, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
  FROM topic_readings),
paired AS (SELECT *, lag(route) OVER (PARTITION BY id {_ARRIVAL}) AS from_route FROM routed)
SELECT partition, "offset", id, "timestamp", from_route, route AS to_route
FROM paired WHERE from_route IS NOT NULL AND from_route <> route"""

LATE_READING_DROP_SQL = TOPIC_READINGS_CTE + f""",
seen AS (
  SELECT *, max("timestamp") FILTER ("timestamp" <= floor(epoch(arrived)) + 3600)
            OVER (ORDER BY arrived, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM topic_readings),
placed AS (
  SELECT *, ("timestamp" // 5 - k) * 5 AS window_start, ("timestamp" // 5 - k) * 5 + 15 AS window_end FROM seen, range(3) t(k)),
judged AS (SELECT *, coalesce(window_end <= seen - 1, false) AS late FROM placed)
SELECT id, window_start, window_end, count(*) FILTER (NOT late) AS kept, count(*) FILTER (late) AS dropped,
       {nan_min('CASE WHEN NOT late THEN temperature END')} AS min_temperature
FROM judged GROUP BY id, window_start, window_end"""

LATE_READING_COUNTS_SQL = TOPIC_READINGS_CTE + f""",
marked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY id {_ARRIVAL}
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM topic_readings)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE "timestamp" < m - 1) AS late
FROM marked GROUP BY id"""

_SLIDING_WINDOWS = """topic_readings, range(3) t(k)"""

EVENT_TIME_SLIDING_MIN_SQL = TOPIC_READINGS_CTE + f"""
SELECT id, ("timestamp" // 5 - k) * 5 AS window_start, ("timestamp" // 5 - k) * 5 + 15 AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM {_SLIDING_WINDOWS} GROUP BY ALL"""

EVENT_TIME_TUMBLING_MIN_SQL = TOPIC_READINGS_CTE + f"""
SELECT id, ("timestamp" // 15) * 15 AS window_start, ("timestamp" // 15) * 15 + 15 AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM topic_readings GROUP BY ALL"""

EVENT_TIME_SLIDING_STATS_SQL = TOPIC_READINGS_CTE + f"""
SELECT id, ("timestamp" // 5 - k) * 5 AS window_start, ("timestamp" // 5 - k) * 5 + 15 AS window_end,
       count(*) AS readings, {nan_min('temperature')} AS min_temperature,
       CASE WHEN bool_or(isnan(temperature)) THEN CAST('NaN' AS DOUBLE) ELSE max(temperature) END
         AS max_temperature
FROM {_SLIDING_WINDOWS} GROUP BY ALL"""

PROCESSING_TUMBLING_MIN_SQL = TOPIC_READINGS_CTE + f"""
SELECT id, make_timestamp((epoch_us(arrived) // 15000000) * 15000000) AS window_start,
       make_timestamp((epoch_us(arrived) // 15000000) * 15000000 + 15000000) AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM topic_readings GROUP BY ALL"""

PROCESSING_SLIDING_MIN_SQL = TOPIC_READINGS_CTE + f"""
SELECT id, make_timestamp((epoch_us(arrived) // 5000000 - k) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrived) // 5000000 - k) * 5000000 + 15000000) AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM {_SLIDING_WINDOWS} GROUP BY ALL"""

READINGS_SUMMARY_PER_SENSOR_SQL = TOPIC_READINGS_CTE + """
SELECT id, count(*) AS readings,
       count(*) FILTER (WHERE isnan(temperature) OR isinf(temperature)) AS nonfinite_readings,
       min(temperature) FILTER (WHERE isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE isfinite(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE isfinite(temperature)) AS mean_temperature,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM topic_readings GROUP BY id"""

ROUTE_COUNTS_PER_SENSOR_SQL = TOPIC_READINGS_CTE + """
SELECT id, count(*) FILTER (WHERE temperature > 30 AND NOT isnan(temperature)) AS high,
       count(*) FILTER (WHERE NOT (temperature > 30 AND NOT isnan(temperature))) AS low
FROM topic_readings GROUP BY id"""

LATEST_READING_BY_EVENT_TIME_SQL = TOPIC_READINGS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, arrived DESC,
                                                        partition DESC, "offset" DESC) AS r
  FROM topic_readings)
SELECT id, "timestamp", temperature, partition, "offset" FROM ranked WHERE r = 1"""

ARRIVAL_LAG_SUMMARY_SQL = TOPIC_READINGS_CTE + """,
lags AS (SELECT id, epoch_us(arrived) / 1000000.0 - "timestamp" AS lag FROM topic_readings)
SELECT id, count(*) AS readings, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM lags GROUP BY id"""

ARCHIVE_TOPIC_VALUES_SQL = """
SELECT partition, "offset", min("timestamp") AS arrived, decode(min(value)) AS value
FROM sensor_topic GROUP BY partition, "offset\""""
