"""Per-key folds over one micro-batch's rows, vectorized with numpy.

Each fold takes the key's state (a dict, empty for a new key) and its new
rows already sorted in scan order, and returns the output rows and the new
state.  They are the streaming counterparts of ``sensorflow.operators.keyed``
and give the same results however the rows are cut into micro-batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view


def rolling_reduce(state: dict, t: np.ndarray, v: np.ndarray, step: int = 5):
    """``R1 = r1``; ``Rk = (min(R(k-1).t, t_k) + step, R(k-1).v + v_k)``.

    Unrolled per batch: ``T_j = step * j + min(T_0, cummin(t_i - step * (i - 1)))``;
    sums are accumulated left to right starting from the carried sum.
    """
    t = t.astype("int64")
    v = v.astype("float64")
    out_t = np.empty(len(t), dtype="int64")
    out_v = np.empty(len(t), dtype="float64")
    start = 0
    if not state:
        state = {"time": int(t[0]), "sum": float(v[0])}
        out_t[0], out_v[0] = t[0], v[0]
        start = 1
    rest_t, rest_v = t[start:], v[start:]
    if len(rest_t):
        j = np.arange(1, len(rest_t) + 1, dtype="int64")
        inner = np.minimum.accumulate(rest_t - step * (j - 1))
        out_t[start:] = step * j + np.minimum(state["time"], inner)
        out_v[start:] = np.cumsum(np.concatenate([[state["sum"]], rest_v]))[1:]
        state = {"time": int(out_t[-1]), "sum": float(out_v[-1])}
    return out_t, out_v, state


def rolling_sum(state: dict, t: np.ndarray, v: np.ndarray):
    """Running sum from the carried sum; the key's first time is kept."""
    v = v.astype("float64")
    if not state:
        state = {"first": int(t[0]), "sum": None}
    base = [] if state["sum"] is None else [state["sum"]]
    sums = np.cumsum(np.concatenate([base, v]))[len(base):]
    return np.full(len(v), state["first"], dtype="int64"), sums, {"first": state["first"], "sum": float(sums[-1])}


def count_sliding_min(state: dict, v: np.ndarray, size: int = 3):
    """Minimum over each value and the ``size - 1`` before it (NaN wins)."""
    prev = list(state.get("tail", []))
    pad = [np.inf] * (size - 1 - len(prev))
    ext = np.concatenate([pad, prev, v.astype("float64")])
    mins = np.min(sliding_window_view(ext, size), axis=1) if size > 1 else v.astype("float64")
    tail = list(np.concatenate([prev, v])[-(size - 1):]) if size > 1 else []
    return mins, {"tail": [float(x) for x in tail]}


def count_tumbling_min(state: dict, v: np.ndarray, size: int = 3):
    """Minimum over complete groups of ``size`` values; returns
    ``(window_numbers, minima, state)``.  Incomplete groups stay pending."""
    pending = list(state.get("pending", []))
    seen = int(state.get("seen", 0))
    first_no = (seen - len(pending)) // size
    ext = np.concatenate([pending, v.astype("float64")])
    full = len(ext) // size
    groups = ext[: full * size].reshape(full, size)
    mins = np.min(groups, axis=1) if full else np.empty(0)
    numbers = np.arange(first_no, first_no + full, dtype="int64")
    rest = ext[full * size:]
    return numbers, mins, {"pending": [float(x) for x in rest], "seen": seen + len(v)}


def previous_values(state: dict, values: pd.Series):
    """The previous value of each row (the carried last value for the first)."""
    prev = pd.concat([pd.Series([state.get("last")], dtype=object), values.astype(object)], ignore_index=True)[:-1]
    return prev.to_numpy(), {"last": values.iloc[-1]}


def running_count(state: dict, n: int):
    """Running occurrence numbers ``c+1 .. c+n`` from the carried count."""
    c = int(state.get("count", 0))
    return np.arange(c + 1, c + n + 1, dtype="int64"), {"count": c + n}
