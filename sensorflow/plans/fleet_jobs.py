"""Reports on the condition of the whole fleet of sensors."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.readings import is_high
from sensorflow.operators import keyed, scan
from sensorflow.operators.records import TOPIC_ARRIVAL_ORDER
from sensorflow.plans import common, defaults
from sensorflow.plans.reference_sql import TOPIC_READINGS_CTE
from sensorflow.session import staged
from sensorflow.sources.tables import read_table

#: How long a reading tells a sensor's status, in seconds.
STATUS_SECONDS = 15
SPIKE_DEGREES = 10.0
#: Timestamps from here on are in milliseconds.
FIRST_MILLISECONDS = 100_000_000_000


def _finite(temperature: str = "temperature") -> Column:
    return F.abs(temperature) < float("inf")  # NaN is greater


def warming_sensors_over_time(spark: SparkSession, data_dir: str, lasts: int = STATUS_SECONDS,
                              slices: int | None = None) -> DataFrame:
    """Numbers of warming and healthy sensors, at every second at which one changes.

    A reading holds until the sensor's next one, ``lasts`` seconds at most.  It adds its
    sensor to a number at its start and takes it off at its end; the numbers are the
    running totals of these changes, which are summed per second first.
    """
    slices = slices or common.topic_parts(spark, data_dir)
    readings = common.topic_readings(spark, data_dir, deduplicate=False)
    last = F.max_by("temperature", F.struct(*TOPIC_ARRIVAL_ORDER))
    # Complements run backwards in time, so that the row before is the sensor's next reading.
    seconds = scan.dealt(readings, slices, "id", "timestamp").groupBy("id", "timestamp").agg(
        last.alias("temperature")).withColumn("_back", F.bitwise_not("timestamp"))
    followed = keyed.previous_value(scan.sliced(seconds, common.SENSOR, ["_back"], slices), common.SENSOR, ["_back"], "timestamp", "_next")
    high = is_high(F.col("temperature"), defaults.HIGH_THRESHOLD).cast("int")
    change = lambda second, sign: F.struct(second.alias("since"), (high * sign).alias("warmer"), ((1 - high) * sign).alias("cooler"))
    changes = followed.select(F.inline(F.array(
        change(F.col("timestamp"), 1), change(F.least("_next", F.try_add("timestamp", F.lit(lasts))), -1))))
    changes = changes.where("since is not null").groupBy("since").agg(F.sum("warmer").alias("warmer"), F.sum("cooler").alias("cooler"))
    changes = changes.where("warmer <> 0 or cooler <> 0")
    totals = {"warming": F.col("warmer"), "healthy": F.col("cooler")}
    return keyed.running_totals(scan.sliced(changes, [], ["since"], slices), [], ["since"], totals).select("since", *totals)


def temperature_spikes(spark: SparkSession, data_dir: str, degrees: float = SPIKE_DEGREES, slices: int | None = None) -> DataFrame:
    """Readings more than ``degrees`` away from the median of the five readings around them."""
    order = ["timestamp", *TOPIC_ARRIVAL_ORDER]
    readings = common.topic_readings(spark, data_dir, deduplicate=False).where(_finite())
    dealt = scan.sliced(readings, common.SENSOR, order, slices or common.topic_parts(spark, data_dir), distinct=True)
    values, n = F.array_sort("_around"), F.size("_around")
    # Halved first, so that the sum of two huge values stays finite.
    median = F.when(n % 2 == 1, F.get(values, F.floor(n / 2).cast("int"))).otherwise(
        F.get(values, (n / 2 - 1).cast("int")) / 2 + F.get(values, (n / 2).cast("int")) / 2)
    spike = (n >= 3) & (F.abs(F.col("temperature") - median) > degrees)
    return keyed.values_around(dealt, common.SENSOR, order, "temperature", 2, "_around", spike).select(
        "partition", "offset", "id", "timestamp", "temperature", median.alias("expected_temperature"))


def _compatible(name: str) -> Column:
    """Unicode's compatibility form, in which look-alike characters are the same."""
    def normal(values: pd.Series) -> pd.Series:
        return values.map(lambda value: unicodedata.normalize("NFKC", value), na_action="ignore")

    return F.pandas_udf(normal, "string")(name)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading that files, topic or database hold, once: ``id, timestamp, temperature``.

    Spellings of a sensor's id are brought together, times in milliseconds become
    seconds, and readings that aren't finite are left out.
    """
    sources = [common.file_readings(spark, data_dir, deduplicate=False), common.topic_readings(spark, data_dir, deduplicate=False),
               read_table(spark, data_dir, "stored_readings")]
    held = [source.select("id", "timestamp", "temperature") for source in sources]
    name = F.translate(F.regexp_replace(_compatible("id"), r"^[\x00-\x20]+|[\x00-\x20]+\z", ""),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    time = F.col("timestamp")
    seconds = F.when(time >= FIRST_MILLISECONDS, F.expr("timestamp div 1000")).otherwise(time)
    return held[0].union(held[1]).union(held[2]).where(_finite()).select(
        name.alias("id"), seconds.alias("timestamp"), (F.col("temperature") + 0.0).alias("temperature")).distinct()


def hourly_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and their least, median and greatest temperature per sensor and hour,
    from a history table of all sources."""
    history = staged(clean_history(spark, data_dir), "reading-history")
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    return history.groupBy("id", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"), F.min("temperature").alias("min_temperature"),
        F.median("temperature").alias("median_temperature"), F.max("temperature").alias("max_temperature"))


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
WARMING_SENSORS_OVER_TIME_SQL = TOPIC_READINGS_CTE + """,
seconds AS (
  SELECT id, "timestamp" AS t, last(temperature ORDER BY arrived, partition, "offset") AS temperature
  FROM topic_readings GROUP BY id, "timestamp"),
held AS (
  SELECT t, least(t + 15, lead(t) OVER (PARTITION BY id ORDER BY t)) AS until,
         CAST(temperature > 30 AND NOT isnan(temperature) AS INT) AS high FROM seconds),
changes AS (
  SELECT since, sum(w) AS w, sum(h) AS h FROM (
    SELECT t AS since, high AS w, 1 - high AS h FROM held UNION ALL SELECT until, -high, high - 1 FROM held) GROUP BY since)
SELECT since, CAST(sum(w) OVER (ORDER BY since) AS BIGINT) AS warming, CAST(sum(h) OVER (ORDER BY since) AS BIGINT) AS healthy
FROM changes WHERE w <> 0 OR h <> 0"""

TEMPERATURE_SPIKES_SQL = TOPIC_READINGS_CTE + """,
around AS (
  SELECT *, median(temperature) OVER w AS expected, count(*) OVER w AS n
  FROM topic_readings WHERE isfinite(temperature)
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp", arrived, partition, "offset" ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT partition, "offset", id, "timestamp", temperature, expected AS expected_temperature
FROM around WHERE n >= 3 AND abs(temperature - expected) > 10"""
