"""Ordered per-key scans that stay balanced when one key is huge.

Running folds per sensor (running sums, row numbers, previous values, count
windows) need every row of a key in order.  ``Window.partitionBy(key)`` would
send all rows of a key to one task.  Here rows are dealt into *slices* instead:
ranges of the sequence (key, order) with about equally many rows each.

1. ``sliced`` deals the rows.  A small key lies in one slice, a huge one in many.
2. The fold runs within each slice, and the rows are written to the shared
   checkpoint folder with what the fold gave so far.
3. ``with_neighbours`` sums up each key and slice in one row, and hands the sums
   on along the key's slices.  Only the first and the last key of a slice can go on
   in another one, so there are at most two such rows per slice, whatever the number
   of rows or keys; they are broadcast to the rows they complete.

The plan is the same for all sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorflow.session import staged

SLICE = "_slice"


def sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None,
           distinct: bool = False) -> DataFrame:
    """``df`` with ``_slice``, dealt by slice.

    ``order`` must be total within a key.  ``distinct`` drops copies: rows equal
    in keys and order, which always share a slice.  ``slices`` is the number of
    slices; it should follow the number of rows, so that a slice fits in a task's memory.
    Without it the session's settings size them.
    """
    number = [slices] if slices else []
    ranged = df.repartitionByRange(*number, *keys, *order).withColumn(SLICE, F.spark_partition_id())
    # One slice a task: dealt by hash, some tasks would get several, and more of them the more slices there are.
    rows = ranged.repartitionById(slices, F.col(SLICE)) if slices else ranged.repartition(*keys, SLICE)
    return rows.dropDuplicates([*keys, SLICE, *order]) if distinct else rows


def dealt(df: DataFrame, parts: int | None, *columns: str) -> DataFrame:
    """``df`` dealt by columns into so many parts; as it is if no number is given."""
    return df.repartition(parts, *columns) if parts else df


def in_slice(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Window over one key's rows in one slice, in order."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def so_far(window: WindowSpec) -> WindowSpec:
    """Frame from the first row to the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Frame from the first row to the one before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_neighbours(rows: DataFrame, keys: Sequence[str], summary: dict[str, Column],
                    hand_on: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """Attach to each row what the other slices of its key hand on.

    ``summary`` aggregates a key's rows in one slice.  ``hand_on`` gets these
    summaries and the window over a key's slices in order, and adds the columns to
    attach; they are null for a key that lies in one slice.  Slice limits come from a sample and
    would change if the rows were worked out twice, so the rows are staged first.
    """
    rows = staged(rows, "slices")
    sums = rows.groupBy(*keys, SLICE).agg(*[column.alias(name) for name, column in summary.items()])
    handed = hand_on(sums, Window.partitionBy(*keys).orderBy(SLICE)).drop(*summary)
    spread = handed.withColumn("_slices", F.count("*").over(Window.partitionBy(*keys))).where("_slices > 1").drop("_slices")
    return rows.join(F.broadcast(spread), [*keys, SLICE], "left")  # at most two rows per slice
