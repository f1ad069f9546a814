"""Numeric helpers: IEEE-style minimum and the JVM's double text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")


def nan_min(values: Column) -> Column:
    """Aggregate minimum that is NaN when any input is NaN.

    Spark's ``min`` skips NaN (it orders NaN above all numbers), while the
    windowed reduce's pairwise ``min`` keeps it.  Because NaN is the largest
    value, ``max`` is NaN exactly when a NaN is present.
    """
    return F.when(F.isnan(F.max(values)), F.lit(NAN)).otherwise(F.min(values))


def nan_least(*values: Column) -> Column:
    """Row-wise minimum of several columns, NaN if any of them is NaN.

    Null inputs are ignored, as in ``least``.
    """
    any_nan = F.lit(False)
    for v in values:
        any_nan = any_nan | F.coalesce(F.isnan(v), F.lit(False))
    return F.when(any_nan, F.lit(NAN)).otherwise(F.least(*values))


def java_double_text(value: Column) -> Column:
    """Render a double as the JVM does: ``10.0``, ``1.0E7``, ``NaN``, ``-0.0``.

    Spark's string cast uses the JVM's double-to-text conversion, so this
    stays inside generated code.  On JVMs from release 19 the conversion is
    the shortest text that reads back to the same double.
    """
    return value.cast("string")
