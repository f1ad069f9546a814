"""Fleet reports on small made-up readings with known answers."""

from __future__ import annotations

from statistics import median

import pandas as pd
import pytest

from sensorflow.operators import scan
from sensorflow.plans import fleet_jobs
from sensorflow.session import staged
from tests.helpers import new_dir, topic_rows, write_table, write_topic


@pytest.mark.parametrize("slices", [None, 6])
def test_warming_sensors_over_time(spark, slices):
    # "a" warms at 100, cools at 105 and falls silent; "b" reports once; the later of two readings at 105 decides.
    folder = new_dir()
    write_topic(folder, topic_rows(["a, 100, 31", "a, 105, 40", "a, 105, 30", "b, 110, 99", "junk"]))
    assert sorted(map(tuple, fleet_jobs.warming_sensors_over_time(spark, folder, slices=slices).collect())) == [
        (100, 1, 0), (105, 0, 1), (110, 1, 1), (120, 1, 0), (125, 0, 0)]


@pytest.mark.parametrize("slices", [None, 4, 9])
def test_temperature_spikes(spark, slices):
    folder = new_dir()
    lines = [f"a, {i}, {v}" for i, v in enumerate([20, 21, 0, 22, 21])] + ["b, 1, 0", "b, 2, 50", "c, 1, 0", "c, 2, NaN", "c, 3, 30", "c, 4, 31"]
    write_topic(folder, topic_rows(lines))
    assert sorted((r.id, r.timestamp, r.temperature, r.expected_temperature) for r in
                  fleet_jobs.temperature_spikes(spark, folder, slices=slices).collect()) == [("a", 2, 0.0, 21.0), ("c", 1, 0.0, 30.0)]


@pytest.mark.parametrize("slices", [1, 5])
def test_spikes_are_found_before_readings_are_staged(spark, monkeypatch, slices):
    # Made-up readings: a busy sensor, one without a name, two with few readings, and lines that are no finite readings.
    temperatures = [20 + i % 7 + 30 * (i % 50 == 9) for i in range(400)]
    lines = [f"busy, {i}, {t}" for i, t in enumerate(temperatures)] + [f", {i}, {t}" for i, t in enumerate([5, -0.0, 50, 0.0, 1])]
    lines += ["one, 1, 99", "two, 1, 0", "two, 2, 99", None, "", "junk", "busy, 9, NaN", "busy, 9, Infinity", "busy, x, 1"]
    rows, folder, kept = topic_rows(lines), new_dir(), []
    write_topic(folder, rows + rows[:60])

    def counted(readings, name):
        held = staged(readings, name)
        kept.append(held.count())
        return held

    monkeypatch.setattr(scan, "staged", counted)
    expected = []
    for first, values in (0, temperatures), (400, [5, 0, 50, 0, 1]):
        around = [median(values[max(0, i - 2):i + 3]) for i in range(len(values))]
        expected += [(first + i, v, m) for i, (v, m) in enumerate(zip(values, around)) if abs(v - m) > 10]
    got = fleet_jobs.temperature_spikes(spark, folder, slices=slices).select("offset", "temperature", "expected_temperature")
    assert sorted(map(tuple, got.collect())) == expected and len(expected) == 9
    # Besides the spikes only each sensor's first two and last two readings of a slice.
    assert kept[0] <= len(expected) + 4 * (slices + 3)


def test_hourly_report_joins_spellings_and_sources(spark):
    folder = new_dir()
    write_topic(folder, topic_rows(["sensor_1, 3600, 10", "SENSOR_1, 3601, 20", "sensor\uff3f1, 3602000000000, 5", "sensor_1\u00a0, 3602, 60",
                                    "sensor_1, 3700, NaN", "sensor_1, 3600, 10"]))
    write_table(folder, "sensor_files", pd.DataFrame({"path": ["f"] * 2, "line_no": [1, 2], "value": ["sensor_1, 3601, 20.0", "sensor_1, 3599, -0.0"]}))
    write_table(folder, "stored_readings", pd.DataFrame({"id": ["sensor_1"] * 2, "timestamp": [3603, 3599], "temperature": [40.0, 0.0]}))
    assert sorted(map(tuple, fleet_jobs.hourly_sensor_report(spark, folder).collect())) == [
        ("sensor_1", 0, 1, 0.0, 0.0, 0.0), ("sensor_1", 3600, 4, 10.0, 30.0, 60.0), ("sensor_1", 3602000000 - 3602000000 % 3600, 1, 5.0, 5.0, 5.0)]
