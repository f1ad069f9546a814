"""Jobs over reading files dropped into a landing folder (``sensor_files``).

A line is one reading; a file dropped twice repeats its ``(path, line_no)``
rows, which count once.  File order is path, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.numbers import java_double_text
from sensorflow.functions.readings import route_label
from sensorflow.operators import keyed, records, routing, windows
from sensorflow.operators.records import FILE_ORDER
from sensorflow.plans import common, defaults
from sensorflow.plans.common import SENSOR
from sensorflow.plans.reference_sql import FILE_READINGS_CTE, TOPIC_READINGS_CTE, nan_min

ROUTED_COLUMNS = ["path", "line_no", "id", "timestamp", "temperature", "route"]


def land_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, one per distinct (path, line_no), exactly as read."""
    return records.dedupe(common.files(spark, data_dir).select("path", "line_no", "value"), records.FILE_POSITION,
                          common.file_parts(spark, data_dir))


def file_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: distinct lines, deliveries, blank, valid and
    malformed lines."""
    per_line = common.files(spark, data_dir).groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("value").alias("value"))
    kind = (F.when(F.col("value") == F.lit(""), F.lit("blank"))
            .when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("malformed")))
    return records.with_parsed(per_line, "value").withColumn("_kind", kind).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.floor(F.sum("_rows") / F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count(F.when(F.col("_kind") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("_kind") == "valid", 1)).alias("valid_lines"),
        F.count(F.when(F.col("_kind") == "malformed", 1)).alias("malformed_lines"),
    )


def route_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid file reading with its route, high above 30 else low."""
    readings = common.file_readings(spark, data_dir)
    return routing.tag_route(readings, defaults.HIGH_THRESHOLD).select(*ROUTED_COLUMNS)


def route_then_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route into high and low, then merge both routes into one output."""
    routed = routing.tag_route(common.file_readings(spark, data_dir), defaults.HIGH_THRESHOLD)
    high = routing.select_routes(routed, [defaults.HIGH])
    low = routing.select_routes(routed, [defaults.LOW])
    return routing.union_all(high, low).select(*ROUTED_COLUMNS)


def connect_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings become ``warming``, low ones ``healthy``, in one output."""
    routed = routing.tag_route(common.file_readings(spark, data_dir), defaults.HIGH_THRESHOLD)
    high = routing.select_routes(routed, [defaults.HIGH])
    low = routing.select_routes(routed, [defaults.LOW])
    keep = ["path", "line_no", "id", "temperature"]
    return routing.connect_map(high, low, keep, keep, "status", defaults.WARMING, defaults.HEALTHY)


def labelled_print_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading rendered as ``label> SensorRecord(id,ts,temp)``."""
    readings = common.file_readings(spark, data_dir)
    label = route_label(F.col("temperature"), defaults.HIGH_THRESHOLD)
    line = F.concat(label, F.lit("> SensorRecord("), F.col("id"), F.lit(","),
                    F.col("timestamp").cast("string"), F.lit(","),
                    java_double_text(F.col("temperature")), F.lit(")"))
    return readings.select("path", "line_no", label.alias("label"), line.alias("line"))


def rolling_reduce_files(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per sensor, in file order, the rolling reduce of each reading."""
    rows = common.sliced_file_readings(spark, data_dir, slices)
    out = keyed.rolling_reduce(rows, SENSOR, FILE_ORDER, step=defaults.REDUCE_STEP)
    return out.select("path", "line_no", "id", F.col("reduced_time").alias("timestamp"),
                      F.col("reduced_value").alias("temperature"))


def count_tumbling_min_files(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Minimum of every complete group of three file readings per sensor."""
    rows = common.sliced_file_readings(spark, data_dir, slices)
    return keyed.count_tumbling_min(rows, SENSOR, FILE_ORDER, size=defaults.COUNT_WINDOW,
                                    parts=common.file_parts(spark, data_dir))


def count_sliding_min_files(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per file reading, the minimum over it and the sensor's two previous ones."""
    rows = common.sliced_file_readings(spark, data_dir, slices)
    out = keyed.count_sliding_min(rows, SENSOR, FILE_ORDER, size=defaults.COUNT_WINDOW)
    return out.select("path", "line_no", "id", "min_temperature")


def files_event_time_sliding_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding event-time minimum per sensor from landing-file readings."""
    readings = common.file_readings(spark, data_dir, deduplicate=False)
    return windows.windowed_min(readings, defaults.WINDOW_SECONDS, defaults.SLIDE_SECONDS,
                                parts=common.file_parts(spark, data_dir))


def union_file_and_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from files and the topic in one set, duplicates across
    sources kept, tagged with their source."""
    cols = ["id", "timestamp", "temperature"]
    from_files = common.file_readings(spark, data_dir).select(F.lit("file").alias("source"), *cols)
    from_topic = common.topic_readings(spark, data_dir).select(F.lit("topic").alias("source"), *cols)
    return routing.union_all(from_files, from_topic)


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
_FILE_RUNNING = "(PARTITION BY id ORDER BY path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ROUTE = "CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END"

LAND_SENSOR_FILES_SQL = """
SELECT path, line_no, min(value) AS value FROM sensor_files GROUP BY path, line_no"""

FILE_INGEST_MANIFEST_SQL = FILE_READINGS_CTE + """,
raw AS (SELECT path, count(*) AS rows_ FROM sensor_files GROUP BY path)
SELECT c.path, count(*) AS lines, CAST(floor(any_value(r.rows_) / count(*)) AS BIGINT) AS copies,
       count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE line <> '' AND reason IS NOT NULL) AS malformed_lines
FROM file_classified c JOIN raw r USING (path) GROUP BY c.path"""

ROUTE_HIGH_LOW_SQL = FILE_READINGS_CTE + f"""
SELECT path, line_no, id, "timestamp", temperature, {_ROUTE} AS route FROM file_readings"""

ROUTE_THEN_UNION_SQL = ROUTE_HIGH_LOW_SQL

CONNECT_STATUS_SQL = FILE_READINGS_CTE + """
SELECT path, line_no, id, temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'warming' ELSE 'healthy' END AS status
FROM file_readings"""

ROLLING_REDUCE_FILES_SQL = FILE_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY path, line_no) AS n FROM file_readings)
SELECT path, line_no, id,
       5 * (n + 1) + min("timestamp" - 5 * greatest(n, 2)) OVER {_FILE_RUNNING} AS "timestamp",
       sum(temperature) OVER {_FILE_RUNNING} AS temperature
FROM numbered"""

COUNT_TUMBLING_MIN_FILES_SQL = FILE_READINGS_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY path, line_no) AS n FROM file_readings)
SELECT id, (n - 1) // 3 AS window_no, {nan_min('temperature')} AS min_temperature
FROM numbered GROUP BY id, (n - 1) // 3 HAVING count(*) = 3"""

COUNT_SLIDING_MIN_FILES_SQL = FILE_READINGS_CTE + f"""
SELECT path, line_no, id,
       {nan_min('temperature', ' OVER (PARTITION BY id ORDER BY path, line_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')}
         AS min_temperature
FROM file_readings"""

FILES_EVENT_TIME_SLIDING_MIN_SQL = FILE_READINGS_CTE + f"""
SELECT id, ("timestamp" // 5 - k) * 5 AS window_start, ("timestamp" // 5 - k) * 5 + 15 AS window_end,
       {nan_min('temperature')} AS min_temperature
FROM file_readings, range(3) t(k) GROUP BY ALL"""

UNION_FILE_AND_TOPIC_READINGS_SQL = FILE_READINGS_CTE.replace("WITH ", "WITH ", 1) + "," + TOPIC_READINGS_CTE.removeprefix("WITH ") + """
SELECT 'file' AS source, id, "timestamp", temperature FROM file_readings
UNION ALL
SELECT 'topic' AS source, id, "timestamp", temperature FROM topic_readings"""
