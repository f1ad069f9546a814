"""Streaming folds equal their batch forms across micro-batch cuts and a
restart from the checkpoint (all input rows are made up)."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from sensorflow.plans import  text_jobs, topic_jobs
from sensorflow.sources.topic import in_arrival_order
from sensorflow.streaming import once
from tests.conftest import assert_same_rows
from tests.helpers import new_dir, topic_rows, write_table, write_topic


def _made_up_records(n: int = 240, seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    lines = []
    for i in range(n):
        sensor = "sensor_1" if rng.random() < 0.4 else f"sensor_{rng.randint(2, 5)}"
        temp = rng.choice(["NaN", "30.0", f"{rng.uniform(10, 45):.3f}", "1.0E7"]) if rng.random() < 0.1 \
            else f"{rng.uniform(10, 45):.6f}"
        line = f"{sensor}, {1748822400 + i * 3 + rng.randint(-20, 5)}, {temp}"
        if rng.random() < 0.05:
            line = "junk"
        lines.append(line)
    rows = topic_rows(lines, partition=0, step_seconds=2.0)
    for r in rows:
        r["partition"] = rng.randint(0, 2)
    # Redeliver a few records, as the topic does.
    return rows + [dict(r) for r in rows[::37]]


def _stream_dir(rows: list[dict], parts: int) -> str:
    folder = new_dir("stream-src-")
    rows = sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    size = -(-len(rows) // parts)
    for i in range(parts):
        write_topic(folder, rows[i * size:(i + 1) * size], name=f"part-{i:03d}.parquet")
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


PARTITIONS = (0, 1, 2)


def _last_signs(rows):
    """Empty records, as idle producers send them, that move every partition past ``rows``."""
    late = max(r["timestamp"] for r in rows) + pd.Timedelta(days=1)
    return [dict(rows[0], partition=p, offset=10**6, timestamp=late, value=None) for p in PARTITIONS]


def _in_order(make_stream):
    """Let ``make_stream`` have the records in arrival order over all partitions."""
    return lambda read: make_stream(in_arrival_order([read.where(f"partition = {p}") for p in PARTITIONS]))


@pytest.fixture(scope="module")
def records():
    return _made_up_records()


@pytest.fixture(scope="module")
def batch_dir(records):
    folder = new_dir()
    write_topic(folder, records)
    return folder


def test_seen_offsets_join_into_ranges():
    pick, seen, ranges = random.Random(3), set(), np.empty(0, np.int64)
    for _ in range(60):
        offsets = np.array(pick.choices(range(200), k=pick.randint(0, 20)), np.int64)
        known = once.is_in(ranges, offsets)
        assert known.tolist() == [o in seen for o in offsets.tolist()]
        ranges = once.joined(ranges, offsets[~known])
        seen.update(offsets.tolist())
    assert once.joined(ranges, np.array(sorted(set(range(200)) - seen), np.int64)).tolist() == [0, 200]


def test_word_totals_stream_equals_batch_after_restart(spark):
    from sensorflow.streaming import delivery

    folder = new_dir()
    # Made-up prose lines split over four files.
    lines = pd.DataFrame({"path": ["a"] * 6 + ["b"] * 4, "line_no": [1, 2, 3, 4, 5, 6, 1, 2, 3, 4],
                          "value": ["x y x", "", "  y", "Y y,", "x", "z  z", "x x", " ", "y", "w"]})
    write_table(folder, "prose_lines", lines)
    src = new_dir("totals-")
    for i, (lo, hi) in enumerate([(0, 3), (3, 5), (5, 8), (8, 10)]):
        write_table(src, f"part-{i}", lines.iloc[lo:hi])
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    out, ckpt = os.path.join(new_dir(), "totals"), os.path.join(new_dir(), "c")

    def stream():
        return spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "2").parquet(src)

    delivery.word_totals_to_table(stream(), out, ckpt)
    delivery.word_totals_to_table(stream(), out, ckpt)
    got = delivery.read_word_totals(spark, out).toPandas()
    expected = text_jobs.streaming_word_totals(spark, folder).toPandas()
    assert_same_rows(got, expected)


def test_republished_messages_hold_every_record_once(spark, records):
    from sensorflow.plans import republish

    folder = new_dir("republish-")
    write_topic(folder, records)
    got = republish.republished_messages(spark, folder).toPandas()
    assert set(got.pop("topic")) == {"test"}
    assert_same_rows(got, topic_jobs.republish_temperatures(spark, folder).toPandas())
