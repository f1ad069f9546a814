"""Rows are sorted and grouped in parts that follow the table's size.

With 20 rows a part, the 1,000 made-up readings must be dealt into 50 parts,
whatever number the session has for its shuffles, and give the same answer as in one.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import scan
from sensorflow.plans import audit_jobs, file_jobs, fleet_jobs, store_jobs, topic_jobs
from sensorflow.session import staged
from sensorflow.sources import tables
from tests.helpers import new_dir, topic_rows, write_table, write_topic

# One busy sensor and 20 others; temperatures are whole, so that sums are exact.
LINES = [f"s{i % 40 if i % 40 < 20 else 'busy'}, {1000 + i}, {i * i % 47}" for i in range(1000)]

SCANS = [
    audit_jobs.warming_episodes,
    fleet_jobs.temperature_spikes,
    topic_jobs.route_transitions,
    topic_jobs.count_tumbling_min,
    topic_jobs.count_sliding_min,
    topic_jobs.late_reading_counts,
    topic_jobs.rolling_reduce_topic,
    topic_jobs.rolling_sum,
]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(tables, "PART_ROWS", 20)


@pytest.mark.parametrize("job", SCANS, ids=lambda job: job.__name__)
def test_ordered_scan_follows_the_table(spark, monkeypatch, small_parts, job):
    folder, slices = new_dir(), []
    write_topic(folder, topic_rows(LINES))

    def counted(rows, name):
        slices.append(rows.select(scan.SLICE).distinct().count())
        return staged(rows, name)

    monkeypatch.setattr(scan, "staged", counted)
    got = sorted(map(str, job(spark, folder).collect()))
    assert 40 <= slices[0] <= 50
    assert got == sorted(map(str, job(spark, folder, slices=1).collect()))


def test_a_task_gets_one_slice(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS sensor", "id")
    dealt = scan.sliced(rows, ["sensor"], ["id"], 50, distinct=True)
    held = dealt.groupBy(F.spark_partition_id()).agg(F.count_distinct(scan.SLICE).alias("slices"), F.count("*").alias("rows")).collect()
    assert len(held) >= 40 and {r.slices for r in held} == {1} and sum(r["rows"] for r in held) == 1000


@pytest.mark.parametrize("job", [topic_jobs.count_sliding_min, fleet_jobs.temperature_spikes], ids=lambda job: job.__name__)
def test_slices_are_summed_up_without_sorting_their_rows(spark, small_parts, job):
    folder = new_dir()
    write_topic(folder, topic_rows(LINES))
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_upsert_follows_the_table(spark, small_parts):
    folder = new_dir()
    write_topic(folder, topic_rows(LINES + ["s1, 1, 5", "s1, 1, 6"]))
    write_table(folder, "stored_readings", pd.DataFrame({"id": ["s1", "old"], "timestamp": [1, 1], "temperature": [7.0, 8.0]}))
    table = store_jobs.stored_readings_upsert(spark, folder)
    assert table.rdd.getNumPartitions() > 50
    rows = {(r.id, r.timestamp): r.temperature for r in table.collect()}
    assert len(rows) == 1002 and rows["s1", 1] == 6 and rows["old", 1] == 8


def test_routes_follow_the_table(spark, small_parts):
    folder = new_dir()
    write_table(folder, "sensor_files", pd.DataFrame({"path": "a.txt", "line_no": [*range(1000), 0], "value": [*LINES, LINES[0]]}))
    merged = file_jobs.route_then_union(spark, folder)
    assert merged.rdd.getNumPartitions() >= 50
    assert sorted(r.line_no for r in merged.collect()) == list(range(1000))


def test_windows_follow_the_table(spark, small_parts):
    folder = new_dir()
    write_topic(folder, topic_rows(LINES) + topic_rows(LINES[:1]))
    stats = topic_jobs.event_time_sliding_stats(spark, folder)
    assert stats.rdd.getNumPartitions() >= 50
    assert sum(r.readings for r in stats.collect()) == 3 * 1000
