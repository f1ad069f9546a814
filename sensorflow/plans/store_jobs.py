"""Jobs that update the stores readings are written to.

* the database table of readings (``stored_readings``): append, upsert,
  idempotent append and deduplication;
* the key-value hash of latest temperatures (``sensor_temp_hash``).

Each job returns the rows to write or the store's content after the run, so
the result can be checked before a writer in ``sensorflow.sinks`` delivers
it.  Joins are on ``(id, timestamp)`` or on the sensor id of one row per
sensor, so their sides grow with distinct keys, not with the raw stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.numbers import java_double_text
from sensorflow.operators import scan
from sensorflow.plans import common, defaults
from sensorflow.plans.reference_sql import TOPIC_READINGS_CTE
from sensorflow.sources.tables import read_table

READING = ["id", "timestamp", "temperature"]
ARRIVAL = ["arrived", "partition", "offset"]


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings").select(*READING)


def _hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_temp_hash").select("hash", "field", "value")


def readings_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after appending every valid distinct record."""
    new_rows = common.topic_readings(spark, data_dir).select(*READING)
    return _stored(spark, data_dir).unionByName(new_rows)


def stored_readings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table with rows inserted twice removed (NaN equals NaN,
    0.0 equals -0.0: Spark normalizes both in grouping keys)."""
    return _stored(spark, data_dir).dropDuplicates(READING)


def stored_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after upserting by (id, timestamp), the last
    arriving record winning."""
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    latest = (scan.dealt(readings, common.topic_parts(spark, data_dir), "id", "timestamp").groupBy("id", "timestamp")
              .agg(F.max_by(F.col("temperature"), F.struct(*ARRIVAL)).alias("temperature")))
    kept = _stored(spark, data_dir).join(latest.select("id", "timestamp"), ["id", "timestamp"], "left_anti")
    return kept.unionByName(latest)


def idempotent_reading_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid readings with no equal row already stored."""
    new_rows = common.topic_readings(spark, data_dir, deduplicate=False).select(*READING).dropDuplicates(READING)
    return new_rows.join(_stored(spark, data_dir), READING, "left_anti")


def latest_temp_to_hash(spark: SparkSession, data_dir: str, hash_name: str = defaults.HASH_NAME) -> DataFrame:
    """The hash store after writing each sensor's last-arriving temperature
    into ``sensor_temp``; other rows keep their value."""
    latest = (common.topic_readings(spark, data_dir, deduplicate=False)
              .groupBy("id")
              .agg(F.max_by(F.col("temperature"), F.struct(*ARRIVAL)).alias("t"))
              .select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                      java_double_text(F.col("t")).alias("new_value")))
    merged = _hash(spark, data_dir).join(latest, ["hash", "field"], "full_outer")
    return merged.select("hash", "field", F.coalesce(F.col("new_value"), F.col("value")).alias("value"))


def stale_hash_fields(spark: SparkSession, data_dir: str, hash_name: str = defaults.HASH_NAME) -> DataFrame:
    """Fields of the live hash whose sensor sent no valid reading."""
    ids = common.topic_readings(spark, data_dir, deduplicate=False).select(F.col("id").alias("field")).distinct()
    live = _hash(spark, data_dir).where(F.col("hash") == F.lit(hash_name))
    return live.join(ids, "field", "left_anti").select("field", "value")


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
READINGS_TO_DATABASE_SQL = TOPIC_READINGS_CTE + """
SELECT id, "timestamp", temperature FROM stored_readings
UNION ALL
SELECT id, "timestamp", temperature FROM topic_readings"""

STORED_READINGS_DEDUPE_SQL = """
SELECT DISTINCT id, "timestamp", temperature FROM stored_readings"""

STORED_READINGS_UPSERT_SQL = TOPIC_READINGS_CTE + """,
latest AS (
  SELECT id, "timestamp", arg_max(temperature, (arrived, partition, "offset")) AS temperature
  FROM topic_readings GROUP BY id, "timestamp")
SELECT s.id, s."timestamp", s.temperature FROM stored_readings s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id AND l."timestamp" = s."timestamp")
UNION ALL
SELECT id, "timestamp", temperature FROM latest"""

IDEMPOTENT_READING_APPEND_SQL = TOPIC_READINGS_CTE + """
SELECT DISTINCT id, "timestamp", temperature FROM topic_readings t
WHERE NOT EXISTS (SELECT 1 FROM stored_readings s
                  WHERE s.id = t.id AND s."timestamp" = t."timestamp"
                    AND (s.temperature = t.temperature OR (isnan(s.temperature) AND isnan(t.temperature))))"""

STALE_HASH_FIELDS_SQL = TOPIC_READINGS_CTE + """
SELECT field, value FROM sensor_temp_hash h
WHERE hash = 'sensor_temp' AND NOT EXISTS (SELECT 1 FROM topic_readings r WHERE r.id = h.field)"""
