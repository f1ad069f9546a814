"""Builders of small raw tables for tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])

EPOCH = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def topic_rows(lines: list[str | None], partition: int = 0, start_offset: int = 0,
               start_second: float = 0.0, step_seconds: float = 1.0) -> list[dict]:
    """One record per line, arriving ``step_seconds`` apart."""
    rows = []
    for i, line in enumerate(lines):
        rows.append({
            "key": None, "value": None if line is None else line.encode("utf-8"), "topic": "sensor",
            "partition": partition, "offset": start_offset + i,
            "timestamp": EPOCH + dt.timedelta(seconds=start_second + i * step_seconds), "timestampType": 0,
        })
    return rows


def write_topic(folder: str, rows: list[dict], name: str = "sensor_topic.parquet") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=TOPIC_SCHEMA), path)
    return path


def write_table(folder: str, name: str, frame: pd.DataFrame, schema: pa.Schema | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
    return path


def new_dir(prefix: str = "sensorflow-test-") -> str:
    return tempfile.mkdtemp(prefix=prefix)
