"""Each topic record once, however often and however late it is delivered again.

Offsets already seen are kept as ranges, per partition and block of offsets.
Offsets of a partition are consecutive, so the ranges of a finished block join
into one: state grows by one small row per block instead of one row per record.
Apply it before records are validated, so that malformed ones leave no gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets whose records are compared in one task.
BLOCK = 100_000


def is_in(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in ``ranges``, a sorted row of starts and (exclusive) ends."""
    return np.searchsorted(ranges, offsets, side="right") % 2 == 1


def joined(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``ranges`` with further offsets, none of which they hold, added."""
    offsets = np.unique(offsets)
    begins = np.r_[True, np.diff(offsets) > 1][:len(offsets)]
    runs = np.column_stack([offsets[begins], offsets[np.roll(begins, -1)] + 1])
    edges = np.sort(np.concatenate([ranges, runs.ravel()]))
    # An offset that ends one range and starts the next appears twice.
    inner = np.r_[False, np.diff(edges) == 0][:len(edges)]
    return edges[~(inner | np.r_[inner[1:], False][:len(edges)])]


def each_record_once(records: DataFrame, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """The streaming ``records`` without redelivered ones."""
    columns = records.columns

    def new_ones(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64) if state.exists else np.empty(0, np.int64)
        for rows in batches:
            rows = rows.drop_duplicates(offset)
            rows = rows[~is_in(seen, rows[offset].to_numpy())]
            if len(rows):
                seen = joined(seen, rows[offset].to_numpy(np.int64))
                yield rows[columns]
        state.update((seen.tobytes(),))

    blocks = records.withColumn("_block", F.floor(F.col(offset) / BLOCK))
    return blocks.groupBy(partition, "_block").applyInPandasWithState(
        new_ones, records.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout)
