"""Jobs that look for outages and for records that a source lost or holds twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.readings import is_high
from sensorflow.operators import keyed, scan
from sensorflow.operators.records import TOPIC_ARRIVAL_ORDER
from sensorflow.plans import common, defaults
from sensorflow.plans.reference_sql import FILE_READINGS_CTE, TOPIC_READINGS_CTE
from sensorflow.sources.tables import read_table

SILENCE_SECONDS = 15
#: Seconds of one sensor that are put in order together.
STRETCH_SECONDS = 3600


def reporting_sessions(spark: SparkSession, data_dir: str, silence: int = SILENCE_SECONDS) -> DataFrame:
    """Per sensor, the periods in which it reported without falling silent for
    more than ``silence`` seconds, with the end of the period before.

    Readings are counted per second, and each sensor's seconds are put in order
    within stretches of ``STRETCH_SECONDS``.  Only one row per stretch is needed
    to join the sessions that cross into the next one, so no task has to order
    all seconds of a busy sensor.
    """
    seconds = common.topic_readings(spark, data_dir).groupBy("id", "timestamp").agg(F.count("*").alias("n"))
    stretch = Window.partitionBy("id", "stretch")
    in_order = stretch.orderBy("timestamp")
    marked = seconds.withColumn("stretch", F.expr(f"timestamp div {STRETCH_SECONDS}")).withColumn(
        "before", F.lag("timestamp").over(in_order)).withColumn("begins", _silent("before", "timestamp", silence))
    parts = marked.withColumn("part", F.sum(F.col("begins").cast("bigint")).over(in_order)).groupBy("id", "stretch", "part").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.sum("n").alias("readings"),
        F.max(F.when(F.col("begins"), F.col("before"))).alias("previous_end"))

    # Only the first part of a stretch can go on with a session of the stretch before.
    stretches = Window.partitionBy("id").orderBy("stretch")
    first = parts.withColumn("last_start", F.max("session_start").over(stretch)).withColumn(
        "last_end", F.max("session_end").over(stretch)).where("part = 1").withColumn(
        "previous_end", F.lag("last_end").over(stretches)).withColumn("begins", _silent("previous_end", "session_start", silence))
    started = F.when(F.col("begins") | (F.col("last_start") > F.col("session_start")), F.col("last_start"))
    going_on = F.last(started, ignorenulls=True).over(stretches.rowsBetween(Window.unboundedPreceding, -1))
    first = first.withColumn("going_on", going_on).select(
        "id", F.when(F.col("begins"), F.col("session_start")).otherwise(F.col("going_on")).alias("session_start"),
        "session_end", "readings", F.when(F.col("begins"), F.col("previous_end")).alias("previous_end"))
    return first.union(parts.where("part > 1").select(first.columns)).groupBy("id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("readings").alias("readings"), F.max("previous_end").alias("previous_end"))


def _silent(before: str, after: str, silence: int) -> Column:
    """Whether more than ``silence`` seconds lie between two readings, or there is none before."""
    exact = F.col(after).cast("decimal(38,0)") - F.col(before).cast("decimal(38,0)")
    return F.coalesce(exact > silence, F.lit(True))


def warming_episodes(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per sensor, every unbroken run of high readings in event-time order, and when
    the sensor's next reading came.

    All readings of an episode have the same number of low readings before them, and
    the low one that ends it comes next in that count.  So an episode is a plain group,
    however long it is and however many tasks put its sensor in order.  It is grouped
    within each slice of its sensor first; only these pieces are counted across slices
    and joined.
    """
    slices = slices or common.topic_parts(spark, data_dir)
    order = ["timestamp", *TOPIC_ARRIVAL_ORDER]
    readings = common.topic_readings(spark, data_dir, deduplicate=False).withColumn(
        "high", is_high(F.col("temperature"), defaults.HIGH_THRESHOLD))
    high, low = lambda column: F.when(F.col("high"), F.col(column)), F.when(~F.col("high"), F.col("timestamp"))
    counted = scan.sliced(readings, common.SENSOR, order, slices, distinct=True).withColumn(
        "before", F.count(low).over(scan.before(scan.in_slice(common.SENSOR, order))))
    pieces = counted.groupBy("id", scan.SLICE, "before").agg(
        F.min(high("timestamp")).alias("started_at"), F.max(high("timestamp")).alias("last_high_at"),
        F.count(high("id")).alias("readings"), F.max(high("temperature")).alias("peak_temperature"),
        F.max(low).alias("recovered_at"), F.count(low).alias("ended"))
    # A low reading alone ends an episode only if that began in an earlier slice.
    placed = keyed.running_totals(pieces, common.SENSOR, ["before"], {"lows": F.col("ended")}).where("readings > 0 or before = 0")
    placed = placed.withColumn("lows", F.col("lows") - F.col("ended"))
    episodes = scan.dealt(placed, slices, "id", "lows").groupBy("id", "lows").agg(
        F.min("started_at").alias("started_at"), F.max("last_high_at").alias("last_high_at"), F.sum("readings").alias("readings"),
        F.max("peak_temperature").alias("peak_temperature"), F.max("recovered_at").alias("recovered_at")).where("readings > 0")
    return keyed.positions(scan.sliced(episodes, common.SENSOR, ["lows"], slices), common.SENSOR, ["lows"]).select(
        "id", F.col(keyed.IDX).alias("episode_no"), "started_at", "last_high_at", "readings", "peak_temperature", "recovered_at")


def reconcile_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often landing files, topic and database hold each distinct reading."""
    sources = {
        "in_files": common.file_readings(spark, data_dir),
        "in_topic": common.topic_readings(spark, data_dir),
        "in_database": read_table(spark, data_dir, "stored_readings", spread=False),
    }
    held = [df.select("id", "timestamp", "temperature", *[F.lit(int(name == other)).alias(other) for other in sources])
            for name, df in sources.items()]
    return held[0].union(held[1]).union(held[2]).groupBy("id", "timestamp", "temperature").agg(
        *[F.sum(name).alias(name) for name in sources])


REPORTING_SESSIONS_SQL = TOPIC_READINGS_CTE + """,
marked AS (
  SELECT id, "timestamp" AS t, lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS p FROM topic_readings),
numbered AS (
  SELECT *, sum(CASE WHEN p IS NULL OR CAST(t AS HUGEINT) - p > 15 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM marked),
sessions AS (
  SELECT id, session, min(t) AS session_start, max(t) AS session_end, count(*) AS readings FROM numbered GROUP BY id, session)
SELECT id, session_start, session_end, readings,
       lag(session_end) OVER (PARTITION BY id ORDER BY session) AS previous_end FROM sessions"""

RECONCILE_READING_SOURCES_SQL = FILE_READINGS_CTE + "," + TOPIC_READINGS_CTE.removeprefix("WITH ") + """,
held AS (
  SELECT id, "timestamp", temperature + 0.0 AS temperature, 1 AS f, 0 AS t, 0 AS d FROM file_readings
  UNION ALL SELECT id, "timestamp", temperature + 0.0, 0, 1, 0 FROM topic_readings
  UNION ALL SELECT id, "timestamp", temperature + 0.0, 0, 0, 1 FROM stored_readings)
SELECT id, "timestamp", temperature, CAST(sum(f) AS BIGINT) AS in_files, CAST(sum(t) AS BIGINT) AS in_topic,
       CAST(sum(d) AS BIGINT) AS in_database
FROM held GROUP BY id, "timestamp", temperature"""


WARMING_EPISODES_SQL = TOPIC_READINGS_CTE + """,
ordered AS (
  SELECT *, temperature > 30 AND NOT isnan(temperature) AS high,
         row_number() OVER w AS n, lead("timestamp") OVER w AS next_at
  FROM topic_readings WINDOW w AS (PARTITION BY id ORDER BY "timestamp", arrived, partition, "offset")),
grouped AS (SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS episode FROM ordered WHERE high)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(n)) AS episode_no, min("timestamp") AS started_at,
       max("timestamp") AS last_high_at, count(*) AS readings, max(temperature) AS peak_temperature,
       last(next_at ORDER BY n) AS recovered_at
FROM grouped GROUP BY id, episode"""
