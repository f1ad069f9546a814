"""Sliced per-key folds against a plain left fold, on random sequences.

Rows are cut into slices of random widths (one row per slice up to all rows in
one); the result must not depend on the cut.
"""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorflow.operators import keyed

values = st.one_of(st.floats(-50, 80, allow_nan=False), st.just(float("nan")), st.just(30.0), st.just(-0.0))
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), values), min_size=1, max_size=40)


def _frame(spark, rows, chunk):
    pdf = pd.DataFrame(rows, columns=["id", "timestamp", "temperature"])
    pdf["seq"] = range(len(pdf))
    pdf = pdf.sort_values(["id", "seq"], ignore_index=True)
    pdf["_slice"] = pdf.index // chunk
    return spark.createDataFrame(pdf, "id string, timestamp long, temperature double, seq long, _slice int")


def _fold(rows):
    """Per row, in order: the python fold results for every operator."""
    state = {}
    out = []
    for i, (key, t, v) in enumerate(rows):
        s = state.setdefault(key, {"n": 0, "T": None, "S": None, "first": t, "last": [], "max": None, "prev": None})
        s["n"] += 1
        s["T"] = t if s["T"] is None else min(s["T"], t) + 5
        s["S"] = v if s["S"] is None else s["S"] + v
        window = (s["last"] + [v])[-3:]
        s["last"] = window
        late = s["max"] is not None and t < s["max"] - 1
        s["max"] = t if s["max"] is None else max(s["max"], t)
        prev = s["prev"]
        s["prev"] = v
        out.append({"seq": i, "idx": s["n"], "T": s["T"], "S": s["S"], "first": s["first"],
                    "wmin": float("nan") if any(math.isnan(x) for x in window) else min(window),
                    "late": late, "prev": prev})
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.integers(1, 12))
def test_folds_equal_left_fold(spark, rows, chunk):
    df = _frame(spark, rows, chunk)
    keys, order = ["id"], ["seq"]
    expected = {r["seq"]: r for r in _fold(rows)}

    got = {r["seq"]: r for r in keyed.rolling_reduce(df, keys, order).collect()}
    for s, e in expected.items():
        assert got[s]["reduced_time"] == e["T"]
        assert _same(got[s]["reduced_value"], e["S"])

    got = {r["seq"]: r for r in keyed.rolling_sum(df, keys, order).collect()}
    for s, e in expected.items():
        assert got[s]["first_time"] == e["first"] and _same(got[s]["sum_value"], e["S"])

    got = {r["seq"]: r for r in keyed.count_sliding_min(df, keys, order).collect()}
    for s, e in expected.items():
        assert _same(got[s]["min_temperature"], e["wmin"])

    got = {r["seq"]: r for r in keyed.positions(df, keys, order).collect()}
    assert all(got[s][keyed.IDX] == e["idx"] for s, e in expected.items())

    got = {r["seq"]: r for r in keyed.late_flags(df, keys, order).collect()}
    assert all(got[s]["late"] == e["late"] for s, e in expected.items())

    got = {r["seq"]: r for r in keyed.previous_value(df, keys, order, "temperature").collect()}
    assert all(_same(got[s]["previous"], e["prev"]) for s, e in expected.items())

    groups = {}
    for (key, _, v), e in zip(rows, _fold(rows)):
        groups.setdefault((key, (e["idx"] - 1) // 3), []).append(v)
    want = {k: (float("nan") if any(math.isnan(x) for x in g) else min(g)) for k, g in groups.items() if len(g) == 3}
    got = {(r["id"], r["window_no"]): r["min_temperature"] for r in keyed.count_tumbling_min(df, keys, order).collect()}
    assert set(got) == set(want) and all(_same(got[k], want[k]) for k in want)


def test_sums_overflow_as_in_order(spark):
    """A sum that became infinite stays so in later slices, and one that only a slice alone would overflow doesn't."""
    big, inf, nan = 1e308, math.inf, math.nan
    cases = {"a": [big, big, -big, 1.0], "b": [-big, big, big, -big], "c": [big, -big, inf, 1.0, -inf, 2.0], "d": [1.0, nan, 2.0, 3.0],
             "e": [-big, -big, big, big], "f": [0.5, 0.25, -0.75, 2.5]}
    rows = [(k, i, v) for k, vs in cases.items() for i, v in enumerate(vs)]
    for width in (1, 2, 3, len(rows)):
        table = spark.createDataFrame([(k, i, v, i, at // width) for at, (k, i, v) in enumerate(rows)],
                                      "id string, timestamp long, temperature double, seq int, _slice int")
        for fold, out in ((keyed.rolling_sum, "sum_value"), (keyed.rolling_reduce, "reduced_value")):
            got = {(r["id"], r["seq"]): r[out] for r in fold(table, ["id"], ["seq"]).collect()}
            for key, values in cases.items():
                total = 0.0
                for i, v in enumerate(values):
                    total += v
                    assert _same(got[key, i], total) or got[key, i] == total, (fold, width, key, i)
