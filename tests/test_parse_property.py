"""The reading-line parser against a plain-Python statement of the rules,
on generated lines (made up for the test) mixing the tricky pieces."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorflow.plans import topic_jobs
from tests.helpers import new_dir, topic_rows, write_topic

_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def _trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def python_parse(line):
    if line is None:
        return "null_value", None
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 3:
        return "too_few_fields", None
    a, b, c = (_trim(p) for p in parts[:3])
    if not _INT.fullmatch(b) or not -2 ** 63 <= int(b) < 2 ** 63:
        return "bad_timestamp", None
    if not _NUM.fullmatch(c):
        return "bad_temperature", None
    return None, (a, int(b), float(c))


pieces = st.sampled_from(["sensor_1", "S", "x", " ", "\t", "\r", " ", ",", ",,", "0", "7", "42", "+", "-",
                          ".", "e", "E5", "NaN", "Infinity", "1.5", "1e3", "99999999999999999999", "é", "１"])
lines = st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=30, max_size=60))
def test_parser_matches_rules(spark, batch):
    folder = new_dir()
    write_topic(folder, topic_rows(batch))
    good = {r["offset"]: (r["id"], r["timestamp"], r["temperature"])
            for r in topic_jobs.parse_topic_readings(spark, folder).collect()}
    bad = {r["offset"]: r["reason"] for r in topic_jobs.quarantine_report(spark, folder).collect()}
    for i, line in enumerate(batch):
        reason, value = python_parse(line)
        if reason:
            assert bad.get(i) == reason, (line, bad.get(i), good.get(i))
        else:
            got = good.get(i)
            assert got is not None, (line, bad.get(i))
            assert got[:2] == value[:2]
            assert (got[2] == value[2]) or (got[2] != got[2] and value[2] != value[2]), (line, got, value)
