"""Shared fixtures: one local Spark session, the data folders, and a
comparison of DataFrames as multisets with a tolerance for doubles."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from sensorflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder is the one the environment names; when none is
    # named, ``checkpoint_root`` makes a private one for the run.
    session = build_session("local[8]", app_name="sensorflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(con: duckdb.DuckDBPyConnection, data_dir: str) -> None:
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, data_dir)
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple)) and pd.isna(v) and not isinstance(v, float)) else v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, str(type(v)), v) if not isinstance(v, tuple) else (1, "", str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Compare two results as multisets of rows; doubles within tolerance,
    NaN equal to NaN, timestamps compared as UTC instants."""
    cols = list(expected.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    # pandas shows whole numbers with nulls as floats; take the expected kind.
    whole = [c for c in cols if pd.api.types.is_float_dtype(got[c]) and not pd.api.types.is_float_dtype(expected[c])]
    got = got.astype({c: "Int64" for c in whole if pd.api.types.is_integer_dtype(expected[c])})
    float_cols = [i for i, c in enumerate(cols) if pd.api.types.is_float_dtype(expected[c]) or pd.api.types.is_float_dtype(got[c])]
    key_cols = [i for i in range(len(cols)) if i not in float_cols]
    g = _rows(got, cols)
    e = _rows(expected, cols)

    def key(row):
        return _sort_key(tuple(row[i] for i in key_cols)) + _sort_key(tuple(
            (round(row[i], 6) if isinstance(row[i], float) else row[i]) for i in float_cols))

    g.sort(key=key)
    e.sort(key=key)
    for a, b in zip(g, e):
        for i in range(len(cols)):
            x, y = a[i], b[i]
            if i in float_cols and isinstance(x, float) and isinstance(y, float):
                if math.isinf(x) or math.isinf(y):
                    assert x == y, f"column {cols[i]}: {a} != {b}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"column {cols[i]}: {a} != {b}"
            else:
                assert x == y, f"column {cols[i]}: {a} != {b}"
