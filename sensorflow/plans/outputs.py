"""End-to-end batch runs: compute a job and deliver its output.

Each function reads the raw tables under ``data_dir``, builds the job's
DataFrame and writes it where it belongs: Parquet or text folders, a topic,
the key-value hash, the search index or the database table.  Folder outputs
are written with ``overwrite`` so a re-run after a failure replaces partial
output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import records
from sensorflow.plans import common, defaults, file_jobs, store_jobs, topic_jobs
from sensorflow.sinks import database, stores, text, topic


def ingest_topic(spark: SparkSession, data_dir: str, out_dir: str, reject_malformed: bool = False) -> None:
    """Write typed readings to ``out_dir/readings`` and malformed records
    with their reason to ``out_dir/quarantine``.  With ``reject_malformed``
    the run fails on the first malformed record instead."""
    readings = topic_jobs.parse_topic_readings(spark, data_dir, reject_malformed=reject_malformed)
    readings.write.mode("overwrite").parquet(os.path.join(out_dir, "readings"))
    if not reject_malformed:
        topic_jobs.quarantine_report(spark, data_dir).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine"))


def write_routes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """High and low file readings to ``out_dir/readings/route=high`` and
    ``route=low``; malformed lines to ``out_dir/quarantine``."""
    file_jobs.route_high_low(spark, data_dir).write.mode("overwrite").partitionBy("route").parquet(
        os.path.join(out_dir, "readings"))
    quarantine = records.file_quarantine(common.files(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))


def write_labelled_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Labelled text outputs of routed readings: ``high``, ``low``, ``all``
    (the merged routes) and ``coMapStream`` (the id, temperature and status
    tuples), each line as ``label> record``."""
    routed = file_jobs.route_then_union(spark, data_dir)
    record = F.concat(F.lit("SensorRecord("), F.col("id"), F.lit(","), F.col("timestamp").cast("string"),
                      F.lit(","), F.col("temperature").cast("string"), F.lit(")"))
    parts = routed.select(F.col("route").alias("label"), record.alias("line")).unionByName(
        routed.select(F.lit("all").alias("label"), record.alias("line")))
    status = file_jobs.connect_status(spark, data_dir)
    co = status.select(F.lit("coMapStream").alias("label"), F.concat(
        F.lit("("), F.col("id"), F.lit(","), F.col("temperature").cast("string"), F.lit(","),
        F.col("status"), F.lit(")")).alias("line"))
    labelled = parts.unionByName(co).withColumn("line", F.concat(F.col("label"), F.lit("> "), F.col("line")))
    text.write_labelled_lines(labelled, out_dir, mode="overwrite")


def publish_temperatures(spark: SparkSession, data_dir: str, topic_name: str, bootstrap_servers: str,
                         only_high: bool = False) -> None:
    """Publish every valid reading's temperature (or only high ones) as text."""
    job = topic_jobs.high_temperatures_to_topic if only_high else topic_jobs.republish_temperatures
    topic.publish(job(spark, data_dir), topic_name, bootstrap_servers)


def store_latest_temperatures(spark: SparkSession, data_dir: str, client_factory: Callable[[], object],
                              hash_name: str = defaults.HASH_NAME) -> None:
    """Set each sensor's last-arriving temperature in the hash.  Setting a
    field is idempotent, so a re-run is harmless."""
    latest = (common.topic_readings(spark, data_dir, deduplicate=False).groupBy("id")
              .agg(F.max_by("temperature", F.struct("arrived", "partition", "offset")).alias("temperature")))
    stores.write_hash(stores.hash_payload(latest, hash_name), client_factory)


def index_readings(spark: SparkSession, data_dir: str, client_factory: Callable[[], object],
                   doc_type: str | None = None) -> None:
    """Bulk-index one document per valid reading into the ``sensor`` index."""
    docs = topic_jobs.readings_to_search_index(spark, data_dir)
    payload = stores.document_payload(docs, {"sensor_id": "sensor_id", "timestamp": "timestamp",
                                             "temperature": "temperature"})
    stores.index_documents(payload, defaults.INDEX_NAME, client_factory, doc_type=doc_type)


def append_readings_to_database(spark: SparkSession, data_dir: str, run: str, connect: Callable[[], object],
                                table: str = "sensorReading", mark: str = "?", print_dir: str | None = None) -> None:
    """Insert every valid distinct reading into the database table; repeating ``run``
    after a failure inserts nothing twice.  Optionally print each reading as a
    labelled line to ``print_dir``."""
    readings = common.topic_readings(spark, data_dir)
    database.append_once(readings, run, ["id", "timestamp", "temperature"], ["partition", "offset"], connect, table, mark=mark)
    if print_dir:
        line = F.concat(F.lit("SensorRecord("), F.col("id"), F.lit(","), F.col("timestamp").cast("string"),
                        F.lit(","), F.col("temperature").cast("string"), F.lit(")"))
        text.write_labelled_lines(readings.select(F.lit("reading").alias("label"), line.alias("line")),
                                  print_dir, mode="overwrite")


def replace_stored_readings(spark: SparkSession, data_dir: str, url: str, table: str = "sensorReading",
                            properties: dict[str, str] | None = None, upsert: bool = False) -> None:
    """Replace the database table's content with its deduplicated rows, or
    with the upsert of the topic's readings keyed by (id, timestamp).  The
    new content is staged in the checkpoint folder first, so the table is
    never overwritten while it is still being read."""
    from sensorflow.session import scratch_path

    result = (store_jobs.stored_readings_upsert if upsert else store_jobs.stored_readings_dedupe)(spark, data_dir)
    staged = scratch_path(spark, "stored-readings")
    result.write.parquet(staged)
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    spark.read.parquet(staged).write.jdbc(url, table, mode="overwrite", properties=props)
