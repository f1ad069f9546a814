"""Shared first steps of the jobs: read, validate, deduplicate, slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import records, scan
from sensorflow.sources.tables import parts, read_table


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_topic")


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_files")


def topic_parts(spark: SparkSession, data_dir: str) -> int | None:
    return parts(spark, data_dir, "sensor_topic")


def file_parts(spark: SparkSession, data_dir: str) -> int | None:
    return parts(spark, data_dir, "sensor_files")


def topic_readings(spark: SparkSession, data_dir: str, deduplicate: bool = True) -> DataFrame:
    return records.topic_readings(topic(spark, data_dir), deduplicate, topic_parts(spark, data_dir) if deduplicate else None)


def file_readings(spark: SparkSession, data_dir: str, deduplicate: bool = True) -> DataFrame:
    return records.file_readings(files(spark, data_dir), deduplicate, file_parts(spark, data_dir) if deduplicate else None)


def sliced_topic_readings(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Valid topic readings in slices of each sensor's arrival order, copies removed."""
    return scan.sliced(topic_readings(spark, data_dir, deduplicate=False), SENSOR, records.TOPIC_ARRIVAL_ORDER,
                       slices or topic_parts(spark, data_dir), distinct=True)


def sliced_file_readings(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Valid file readings in slices of each sensor's file order, copies removed."""
    return scan.sliced(file_readings(spark, data_dir, deduplicate=False), SENSOR, records.FILE_ORDER,
                       slices or file_parts(spark, data_dir), distinct=True)


SENSOR = ["id"]
