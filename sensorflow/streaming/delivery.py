"""Streaming delivery through ``foreachBatch`` handlers.

Each handler makes a replayed micro-batch (after a restart from the
checkpoint) harmless: totals and latest values are written under the batch
id and read back as the newest per key, hash fields are overwritten, and
database rows are written along with a ledger of what is done.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.plans import defaults, stream_jobs
from sensorflow.sinks import database, stores
from sensorflow.streaming import once, runner


def word_totals_to_table(lines_stream: DataFrame, out_dir: str, checkpoint: str) -> runner.StreamReport:
    """Keep word totals in ``out_dir``: every micro-batch appends the new
    totals of the words it touched, under its batch id (a replayed batch
    overwrites its own folder)."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return runner.run_for_each_batch(stream_jobs.word_totals_stream(lines_stream), keep, checkpoint, mode="update")


def read_word_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the newest row per word."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def latest_to_hash(records_stream: DataFrame, client_factory: Callable[[], object], checkpoint: str,
                   hash_name: str = defaults.HASH_NAME) -> runner.StreamReport:
    """Set each sensor's last-arriving temperature.  A record of a slower partition that
    arrived before the value already set changes nothing."""
    def send(batch: DataFrame, batch_id: int) -> None:
        stores.write_hash(stores.hash_payload(batch, hash_name), client_factory)

    return runner.run_for_each_batch(stream_jobs.latest_temperatures(records_stream), send, checkpoint, mode="append")


def readings_to_database(records_stream: DataFrame, connect: Callable[[], object], checkpoint: str, job: str = "readings",
                         table: str = "sensorReading", mark: str = "?") -> runner.StreamReport:
    """Append every valid reading, once however often its record or micro-batch comes.

    ``job`` names this checkpoint's entries in the ledger (see ``database.append_once``)."""
    def send(batch: DataFrame, batch_id: int) -> None:
        database.append_once(batch, f"{job}-{batch_id}", ["id", "timestamp", "temperature"], ["partition", "offset"], connect,
                             table, mark=mark)

    readings = stream_jobs.stream_readings(once.each_record_once(records_stream.select(*stream_jobs.RECORD)))
    return runner.run_for_each_batch(readings, send, checkpoint, mode="append")


def readings_to_index(records_stream: DataFrame, client_factory: Callable[[], object], checkpoint: str,
                      doc_type: str | None = None, idempotent: bool = False) -> runner.StreamReport:
    """Index one document per valid reading of every micro-batch.  With
    ``idempotent`` the document id is the record's ``partition-offset``."""
    def send(batch: DataFrame, batch_id: int) -> None:
        docs = batch.dropDuplicates(["partition", "offset"]).withColumn(
            "doc_id", F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")))
        payload = stores.document_payload(docs, {"sensor_id": "id", "timestamp": "timestamp",
                                                 "temperature": "temperature"})
        payload = payload.join(docs.select("partition", "offset", "doc_id"), ["partition", "offset"])
        stores.index_documents(payload, defaults.INDEX_NAME, client_factory, doc_type=doc_type,
                               id_col="doc_id" if idempotent else None)

    return runner.run_for_each_batch(stream_jobs.stream_readings(records_stream), send, checkpoint, mode="append")
