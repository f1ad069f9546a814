"""Keyed running folds on streams, with state that survives restarts.

``fold_stream`` groups a streaming DataFrame by key and runs one of the folds in
``sensorflow.streaming.folds`` inside ``applyInPandasWithState`` (append mode, one
output row per input row or per completed count window).

With ``arrival``, rows wait in the key's state until the watermark has passed their
arrival time, and are then folded in order.  For a stream from
``sources.topic.in_arrival_order`` this means that every partition has got so far.
Results then equal the batch operators for any cut into micro-batches and however
far one partition lags.  A record delivered again is dropped: as a copy while the
first one waits, as a late row after that.  State holds the fold's carry and the
waiting rows.

Without ``arrival`` rows are folded in micro-batch order, sorted within each.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from sensorflow.streaming import folds


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> list[pd.DataFrame]:
    return [pa.ipc.open_stream(data).read_pandas()] if data else []


def fold_stream(stream: DataFrame, key: Sequence[str], order: Sequence[str], out_fields: Sequence[StructField],
                step: Callable[[dict, pd.DataFrame], tuple[pd.DataFrame, dict]], arrival: str | None = None) -> DataFrame:
    """Run ``step(carry, rows) -> (out_rows, carry)`` per key.

    ``rows`` are the key's next rows, sorted by ``order`` with copies removed;
    ``out_rows`` must hold ``out_fields``.  ``arrival`` names the arrival time in
    microseconds.  Spark's checkpoint keeps a replayed micro-batch from being folded
    twice.
    """
    key, order = list(key), list(order)
    out_schema = StructType([stream.schema[k] for k in key] + list(out_fields))
    out_cols = [f.name for f in out_schema.fields]

    def run(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        carry, waiting = ("{}", b"") if not state.exists else state.get
        carry = json.loads(carry)
        rows = pd.concat([*_unpacked(waiting), *([] if state.hasTimedOut else batches)], ignore_index=True)
        rows = rows.sort_values(order, kind="mergesort").drop_duplicates(order)
        later = rows.iloc[:0]
        if arrival:
            passed = rows[arrival] < state.getCurrentWatermarkMs() * 1000
            rows, later = rows[passed], rows[~passed]
        out = rows.iloc[:0]
        if len(rows):
            out, carry = step(carry, rows.reset_index(drop=True))
        state.update((json.dumps(carry), _packed(later) if len(later) else b""))
        if len(later):
            state.setTimeoutTimestamp(int(later[arrival].min()) // 1000)
        if len(out):
            yield out.assign(**dict(zip(key, key_values)))[out_cols]

    timeout = GroupStateTimeout.EventTimeTimeout if arrival else GroupStateTimeout.NoTimeout
    return stream.groupBy(*key).applyInPandasWithState(run, out_schema, "carry string, waiting binary", "append", timeout)


def rolling_reduce_step(time: str = "timestamp", value: str = "temperature", step: int = 5,
                        keep: Sequence[str] = ()):
    def run(carry: dict, rows: pd.DataFrame):
        t, v, carry = folds.rolling_reduce(carry, rows[time].to_numpy(), rows[value].to_numpy(), step)
        out = rows[list(keep)].copy()
        out[time], out[value] = t, v
        return out, carry
    return run


def rolling_sum_step(time: str = "timestamp", value: str = "temperature", keep: Sequence[str] = ()):
    def run(carry: dict, rows: pd.DataFrame):
        t, v, carry = folds.rolling_sum(carry, rows[time].to_numpy(), rows[value].to_numpy())
        out = rows[list(keep)].copy()
        out[time], out[value] = t, v
        return out, carry
    return run


def count_sliding_min_step(value: str = "temperature", size: int = 3, keep: Sequence[str] = (),
                           out_col: str = "min_temperature"):
    def run(carry: dict, rows: pd.DataFrame):
        mins, carry = folds.count_sliding_min(carry, rows[value].to_numpy(), size)
        out = rows[list(keep)].copy()
        out[out_col] = mins
        return out, carry
    return run


def count_tumbling_min_step(value: str = "temperature", size: int = 3, out_col: str = "min_temperature"):
    def run(carry: dict, rows: pd.DataFrame):
        numbers, mins, carry = folds.count_tumbling_min(carry, rows[value].to_numpy(), size)
        return pd.DataFrame({"window_no": numbers, out_col: mins}), carry
    return run


def transitions_step(route: str = "route", keep: Sequence[str] = ()):
    def run(carry: dict, rows: pd.DataFrame):
        prev, carry = folds.previous_values(carry, rows[route])
        out = rows[list(keep)].copy()
        out["from_route"], out["to_route"] = prev, rows[route].to_numpy()
        changed = pd.notna(out["from_route"]) & (out["from_route"] != out["to_route"])
        return out[changed.to_numpy()], carry
    return run


def running_count_step(keep: Sequence[str] = (), out_col: str = "running_n"):
    def run(carry: dict, rows: pd.DataFrame):
        counts, carry = folds.running_count(carry, len(rows))
        out = rows[list(keep)].copy()
        out[out_col] = counts
        return out, carry
    return run
