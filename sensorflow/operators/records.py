"""Turning raw topic records and file lines into typed readings.

Topic records arrive in the message-source schema (``key, value, topic,
partition, offset, timestamp, timestampType``); a record delivered twice
appears as two identical rows with the same ``(partition, offset)``.  File
lines arrive as ``(path, line_no, value)``; a file dropped twice repeats
``(path, line_no)``.

``dedupe`` brings the copies of a record's position together: positions spread
evenly, so no task receives a hot key.  Copies are rare, so with ``parts`` all
rows are dealt into so many parts first, and no task has to keep the positions
of a whole input split.  Parsing is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import STAGE_COLUMNS, decode_utf8, reading_stages
from sensorflow.operators.scan import dealt

TOPIC_POSITION = ["partition", "offset"]
FILE_POSITION = ["path", "line_no"]
# Arrival order of topic records: record time, then partition, then offset.
TOPIC_ARRIVAL_ORDER = ["arrived", "partition", "offset"]
FILE_ORDER = ["path", "line_no"]


def topic_lines(topic: DataFrame) -> DataFrame:
    """Project topic records to ``partition, offset, arrived, line``."""
    return topic.select(
        "partition", "offset",
        F.col("timestamp").alias("arrived"),
        decode_utf8(F.col("value")).alias("line"),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Project landing-file rows to ``path, line_no, line``."""
    return files.select("path", "line_no", F.col("value").alias("line"))


def dedupe(df: DataFrame, position: list[str], parts: int | None = None) -> DataFrame:
    """Keep one row per position; copies of a record are identical."""
    return dealt(df, parts, *position).dropDuplicates(position)


def with_parsed(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed reading fields ``id, timestamp, temperature`` and the
    validation ``reason`` (null when the line is valid)."""
    out = df
    for stage in reading_stages(F.col(line_col)):
        out = out.withColumns(stage)
    return out.drop(*STAGE_COLUMNS)


def valid_only(parsed: DataFrame) -> DataFrame:
    """Keep valid lines, as typed readings (``id, timestamp, temperature``).

    The rows are selected by a generator (a one-element array for a valid
    line, none otherwise) rather than a filter.  A filter on the parsed
    columns would be pushed below the parsing projections with every
    column reference inlined, repeating the split, patterns and casts many
    times per row; nothing is pushed below a generator.
    """
    keep = [c for c in parsed.columns if c not in ("id", "timestamp", "temperature", "reason")]
    # Valid lines always have an id; saying so lets joins on it skip
    # inferred null filters.
    typed = F.struct(F.coalesce(F.col("id"), F.lit("")).alias("id"), "timestamp", "temperature")
    chosen = F.when(F.col("reason").isNull(), F.array(typed))
    return parsed.select(*keep, F.inline(chosen))


def malformed_only(parsed: DataFrame) -> DataFrame:
    """Keep malformed lines with their ``reason`` (selected by a generator,
    see ``valid_only``)."""
    keep = [c for c in parsed.columns if c not in ("id", "timestamp", "temperature", "reason")]
    chosen = F.when(F.col("reason").isNotNull(), F.array(F.struct(F.col("reason").alias("reason"))))
    return parsed.select(*keep, F.inline(chosen))


def topic_readings(topic: DataFrame, deduplicate: bool = True, parts: int | None = None) -> DataFrame:
    """Valid topic readings: ``partition, offset, arrived, id, timestamp, temperature``.

    ``deduplicate=False`` skips the position shuffle for callers whose result
    does not change when a record is counted twice (minimum, maximum,
    latest value, existence).
    """
    parsed = with_parsed(topic_lines(topic))
    readings = valid_only(parsed.drop("line"))
    return dedupe(readings, TOPIC_POSITION, parts) if deduplicate else readings


def topic_quarantine(topic: DataFrame) -> DataFrame:
    """Malformed topic records: ``partition, offset, value, reason``."""
    parsed = with_parsed(topic_lines(topic))
    bad = malformed_only(parsed).select(
        "partition", "offset", F.col("line").alias("value"), "reason")
    return dedupe(bad, TOPIC_POSITION)


def file_readings(files: DataFrame, deduplicate: bool = True, parts: int | None = None) -> DataFrame:
    """Valid file readings: ``path, line_no, id, timestamp, temperature``."""
    parsed = with_parsed(file_lines(files))
    readings = valid_only(parsed.drop("line"))
    return dedupe(readings, FILE_POSITION, parts) if deduplicate else readings


def file_quarantine(files: DataFrame) -> DataFrame:
    """Malformed, non-blank file lines: ``path, line_no, value, reason``."""
    parsed = with_parsed(file_lines(files))
    bad = malformed_only(parsed).where(F.col("line") != F.lit("")).select(
        "path", "line_no", F.col("line").alias("value"), "reason")
    return dedupe(bad, FILE_POSITION)


def epoch_seconds(type_name: str, ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down, of a timestamp column.

    A zone-less timestamp is read in the session time zone, which
    ``build_session`` sets to UTC.
    """
    if type_name == "timestamp_ntz":
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    else:
        micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def events_as_readings(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Read the shared events table as readings.

    ``id`` is ``sensor_<user_id>``, ``timestamp`` the whole UTC seconds of
    ``ts`` (rounded down), ``temperature`` the value; rows missing any of
    them are skipped and rows equal in every column count once.  ``seq`` is
    the event id; ``event_type`` and ``props`` are kept so that ordering
    ties stay deterministic.
    """
    rows = events.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    if not deduplicate:
        # For answers a repeated row cannot change (minimum, maximum), read
        # only the three columns a reading needs.
        return rows.select(
            F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
            epoch_seconds(events.schema["ts"].dataType.simpleString(), F.col("ts")).alias("timestamp"),
            F.col("value").alias("temperature"))
    rows = rows.dropDuplicates()
    return rows.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        epoch_seconds(events.schema["ts"].dataType.simpleString(), F.col("ts")).alias("timestamp"),
        F.col("value").alias("temperature"),
        F.col("ts"),
        F.col("event_type"),
        F.col("props"),
        F.col("user_id"),
    )
