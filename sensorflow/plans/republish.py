"""The live republishing job: follow the reading topic and publish every
temperature as text to another topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.plans import stream_jobs
from sensorflow.session import scratch_path
from sensorflow.sinks import text, topic
from sensorflow.sources.tables import read_table_stream
from sensorflow.sources.topic import subscribe
from sensorflow.streaming import runner

SOURCE_TOPIC, TARGET_TOPIC = "sensor", "test"
PRINT_LABEL = "unionDstream"


def start(spark: SparkSession, bootstrap_servers: str, checkpoint: str, printed: str):
    """Start the job; returns the publishing and the printing query.

    Both resume from below ``checkpoint`` after a stop.  Each published value is
    also printed under its label as a text line below ``printed``.
    """
    messages = stream_jobs.publish_payload(subscribe(spark, SOURCE_TOPIC, bootstrap_servers))
    lines = messages.select(F.lit(PRINT_LABEL).alias("label"), F.concat(F.lit(f"{PRINT_LABEL}> "), "value").alias("line"))
    return (topic.publish_stream(messages, TARGET_TOPIC, bootstrap_servers, f"{checkpoint}/publish"),
            text.labelled_lines_stream(lines, printed, f"{checkpoint}/print"))


def republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that the job publishes for the stored topic records, read
    as a stream: ``partition, offset, topic, value``."""
    folder = scratch_path(spark, "republished")
    messages = stream_jobs.publish_payload(read_table_stream(spark, data_dir, "sensor_topic")).select(
        "partition", "offset", F.lit(TARGET_TOPIC).alias("topic"), "value")
    runner.run_to_table(messages, f"{folder}/messages", f"{folder}/checkpoint")
    return spark.read.schema(messages.schema).parquet(f"{folder}/messages")
