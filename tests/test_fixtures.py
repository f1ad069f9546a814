"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from sensorflow.plans import audit_jobs, file_jobs, text_jobs, topic_jobs
from tests.helpers import EPOCH, new_dir, topic_rows, write_table, write_topic

# Six reading lines of four made-up sensors; lines 3/5 share id and time.
READING_LINES = [
    "sensor_1, 1749000199, 35.25",
    "sensor_6, 1749000201, 15.5",
    "sensor_7, 1749000202, 6.75",
    "sensor_10, 1749000205, 38.125",
    "sensor_7, 1749000202, 10.0",
    "sensor_10, 1749000205, 10.0",
]


@pytest.fixture(scope="module")
def reading_dir():
    folder = new_dir()
    write_topic(folder, topic_rows(READING_LINES))
    files = pd.DataFrame({"path": ["landing/a.txt"] * 6, "line_no": list(range(1, 7)), "value": READING_LINES})
    write_table(folder, "sensor_files", files)
    return folder


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_rolling_reduce_and_sum(spark, reading_dir):
    red = _by_offset(topic_jobs.rolling_reduce_topic(spark, reading_dir))
    assert [red[i]["timestamp"] for i in range(6)] == [1749000199, 1749000201, 1749000202, 1749000205,
                                                     1749000207, 1749000210]
    assert red[4]["temperature"] == pytest.approx(16.75)
    assert red[5]["temperature"] == pytest.approx(48.125)
    rs = _by_offset(topic_jobs.rolling_sum(spark, reading_dir))
    assert rs[4]["timestamp"] == 1749000202 and rs[4]["temperature"] == pytest.approx(16.75)


def test_count_windows(spark, reading_dir):
    assert topic_jobs.count_tumbling_min(spark, reading_dir).count() == 0
    sliding = _by_offset(topic_jobs.count_sliding_min(spark, reading_dir))
    assert [sliding[i]["min_temperature"] for i in range(6)] == [
        35.25, 15.5, 6.75, 38.125, 6.75, 10.0]


def test_event_time_sliding_windows(spark, reading_dir):
    rows = topic_jobs.event_time_sliding_min(spark, reading_dir).collect()
    assert len(rows) == 12
    first = {}
    for r in rows:
        first[r["id"]] = min(first.get(r["id"], r["window_start"]), r["window_start"])
    assert first == {"sensor_1": 1749000185, "sensor_6": 1749000190, "sensor_7": 1749000190,
                     "sensor_10": 1749000195}


def test_routes_and_labels(spark, reading_dir):
    labels = {r["line_no"]: r["line"] for r in file_jobs.labelled_print_lines(spark, reading_dir).collect()}
    assert labels[1] == "high> SensorRecord(sensor_1,1749000199,35.25)"
    assert labels[5] == "low> SensorRecord(sensor_7,1749000202,10.0)"
    status = {r["line_no"]: r["status"] for r in file_jobs.connect_status(spark, reading_dir).collect()}
    assert [status[i] for i in range(1, 7)] == ["warming", "healthy", "healthy", "warming", "healthy", "healthy"]


def test_parse_edge_cases(spark):
    # Made-up lines covering each validation rule.
    lines = ["a, 1, 2.5, extra", "a, 1", "a, 1.0, 2", "a, 1, x", "", None, "b,2,3,,,", "c,3,,",
             "\td ,\t4 , 1.0E7\r", "e, +5, +30", "f, 6, NaN", "g, 7, -Infinity", "h, 99999999999999999999, 1",
             "i , 8, 1", "j, 9, 1d", " ,10,.5"]
    folder = new_dir()
    write_topic(folder, topic_rows(lines))
    good = {r["offset"]: (r["id"], r["timestamp"], r["temperature"])
            for r in topic_jobs.parse_topic_readings(spark, folder).collect()}
    bad = {r["offset"]: r["reason"] for r in topic_jobs.quarantine_report(spark, folder).collect()}
    assert good[0] == ("a", 1, 2.5)
    assert bad[1] == "too_few_fields" and bad[2] == "bad_timestamp" and bad[3] == "bad_temperature"
    assert bad[4] == "too_few_fields" and bad[5] == "null_value"
    assert good[6] == ("b", 2, 3.0) and bad[7] == "too_few_fields"
    assert good[8] == ("d", 4, 1.0e7) and good[9] == ("e", 5, 30.0)
    assert math.isnan(good[10][2]) and good[11][2] == float("-inf")
    assert bad[12] == "bad_timestamp"
    assert good[13][0] == "i "
    assert bad[14] == "bad_temperature"
    assert good[15] == ("", 10, 0.5)
    assert set(good) | set(bad) == set(range(len(lines))) and not set(good) & set(bad)


def test_route_threshold_and_nan(spark):
    lines = ["s, 1, 30.0", "s, 2, 30.01", "s, 3, NaN", "s, 4, Infinity"]
    folder = new_dir()
    files = pd.DataFrame({"path": ["p"] * 4, "line_no": [1, 2, 3, 4], "value": lines})
    write_table(folder, "sensor_files", files)
    routes = {r["line_no"]: r["route"] for r in file_jobs.route_high_low(spark, folder).collect()}
    assert routes == {1: "low", 2: "high", 3: "low", 4: "high"}


def test_rolling_reduce_example_and_count_windows(spark):
    # One made-up sensor: timestamps 100, 200, 300, 50 and values 5, 3, 8, 9, 7, 6, 1.
    ts = [100, 200, 300, 50, 60, 70, 80]
    vals = [5, 3, 8, 9, 7, 6, 1]
    lines = [f"s, {t}, {v}" for t, v in zip(ts, vals)]
    folder = new_dir()
    write_topic(folder, topic_rows(lines))
    red = _by_offset(topic_jobs.rolling_reduce_topic(spark, folder, slices=4))
    assert [red[i]["timestamp"] for i in range(4)] == [100, 105, 110, 55]
    tumbling = sorted((r["window_no"], r["min_temperature"]) for r in topic_jobs.count_tumbling_min(spark, folder, slices=4).collect())
    assert tumbling == [(0, 3.0), (1, 6.0)]
    sliding = _by_offset(topic_jobs.count_sliding_min(spark, folder, slices=4))
    assert [sliding[i]["min_temperature"] for i in range(7)] == [5, 3, 3, 3, 7, 6, 1]


def test_nan_in_count_window(spark):
    lines = ["s, 1, 5", "s, 2, NaN", "s, 3, 1", "s, 4, 2"]
    folder = new_dir()
    write_topic(folder, topic_rows(lines))
    sliding = _by_offset(topic_jobs.count_sliding_min(spark, folder, slices=3))
    assert sliding[0]["min_temperature"] == 5
    assert all(math.isnan(sliding[i]["min_temperature"]) for i in (1, 2, 3))


def test_duplicates_count_once(spark):
    rows = topic_rows(["s, 1, 5", "s, 2, 6"])
    folder = new_dir()
    write_topic(folder, rows + [dict(rows[0])])
    assert topic_jobs.parse_topic_readings(spark, folder).count() == 2
    copies = {r["offset"]: r["copies"] for r in topic_jobs.dedupe_topic_records(spark, folder).collect()}
    assert copies == {0: 2, 1: 1}
    assert {r["offset"]: r["temperature"] for r in topic_jobs.rolling_sum(spark, folder).collect()} == {0: 5.0, 1: 11.0}


def test_tokens(spark):
    folder = new_dir()
    lines = pd.DataFrame({"path": ["f"] * 4, "line_no": [1, 2, 3, 4], "value": ["a  b ", " a", "", " "]})
    write_table(folder, "prose_lines", lines)
    toks = {}
    for r in text_jobs.tokenize_lines(spark, folder).collect():
        toks.setdefault(r["line_no"], []).append((r["position"], r["token"]))
    assert [t for _, t in sorted(toks[1])] == ["a", "", "b"]
    assert [t for _, t in sorted(toks[2])] == ["", "a"]
    assert [t for _, t in sorted(toks[3])] == [""]
    assert 4 not in toks
    counts = {r["word"]: r["n"] for r in text_jobs.batch_word_count(spark, folder).collect()}
    assert counts == {"a": 2, "b": 1, "": 3}
    running = sorted((r["line_no"], r["position"], r["running_n"]) for r in text_jobs.streaming_word_count(spark, folder).collect())
    assert running == [(1, 1, 1), (1, 3, 1), (2, 2, 2)]


def test_rolling_reduce_takes_the_lowest_time(spark):
    folder = new_dir()
    write_topic(folder, topic_rows([f"sensor_1, {t}, 1.0" for t in (5, -2**63, 7)]))
    got = _by_offset(topic_jobs.rolling_reduce_topic(spark, folder))
    assert [got[i]["timestamp"] for i in range(3)] == [5, -2**63 + 5, -2**63 + 10]


def test_reporting_sessions_across_stretches(spark):
    # Made-up times: sessions over several stretches, silences at and beside their borders, extreme values.
    times = {"long": [*range(3000, 12000, 15), 12001, 14399, 14400, 14416, 18000], "zero": [-3601, -3600, -5, 0, 5, 3599, 3615],
             "far": [-2**63, 7200, 7200, 2**63 - 1], "once": [3600]}
    folder = new_dir()
    write_topic(folder, topic_rows([f"{k}, {t}, 1.5" for k, v in times.items() for t in v]))
    expected = []
    for sensor, seconds in times.items():
        sessions = []
        for t in seconds:
            if sessions and t - sessions[-1][2] <= 15:
                sessions[-1][2:4] = t, sessions[-1][3] + 1
            else:
                sessions.append([sensor, t, t, 1, sessions[-1][2] if sessions else None])
        expected += map(tuple, sessions)
    found = audit_jobs.reporting_sessions(spark, folder)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    # No step puts all seconds of a sensor in order.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(id#" in plan and not re.search(r"windowspecdefinition\(id#\d+, timestamp#", plan)


def test_late_readings_are_dropped_from_closed_windows_only(spark):
    # Made-up readings of one sensor in arrival order.  When 101 and 80 come, the watermark is 105.
    base = int(EPOCH.timestamp())
    folder = new_dir()
    write_topic(folder, topic_rows([f"s, {base + t}, {t}" for t in (100, 106, 101, 80)] + [f"s, {base * 1000}, 1", f"s, {base + 107}, 7"]))
    for slices in (None, 3):
        got = {r["window_start"] - base: (r["kept"], r["dropped"], r["min_temperature"])
               for r in topic_jobs.late_reading_drop(spark, folder, slices=slices).collect() if r["window_start"] < 2 * base}
        # A reading in milliseconds, far ahead of its arrival, closes nothing.
        assert got == {70: (0, 1, None), 75: (0, 1, None), 80: (0, 1, None), 90: (1, 1, 100.0), 95: (4, 0, 7.0),
                       100: (4, 0, 7.0), 105: (2, 0, 7.0)}


def test_warming_episodes(spark):
    # Made-up readings; the last one of "a" arrives late and splits its first episode.
    lines = ["a, 10, 31", "a, 20, 35.5", "a, 30, Infinity", "a, 40, 30.0", "a, 50, 40", "A, 10, 29", "b, 5, NaN", "b, 6, 99", "a, 25, 2"]
    folder = new_dir()
    write_topic(folder, topic_rows(lines))
    inf = math.inf
    for slices in (None, 5):
        assert sorted(map(tuple, audit_jobs.warming_episodes(spark, folder, slices).collect()), key=str) == [
            ("a", 1, 10, 20, 2, 35.5, 25), ("a", 2, 30, 30, 1, inf, 40), ("a", 3, 50, 50, 1, 40.0, None), ("b", 1, 6, 6, 1, 99.0, None)]
