"""Validation and typing of reading lines, as column expressions.

A reading line is ``id, timestamp, temperature``.  The rules follow the way
the way a JVM reader of these lines treats them:

* the text is split on ``,`` and trailing empty fields are not counted, so
  ``a,1,2,,`` has three fields and ``a,1,,`` only two;
* each of the first three fields is trimmed of leading and trailing
  characters up to U+0020 (space, tab, CR and the other controls; a
  no-break space is kept);
* ``id`` is the trimmed first field, case and Unicode kept, possibly empty;
* ``timestamp`` must be a whole signed decimal integer inside bigint range;
* ``temperature`` must be a decimal or scientific number with an optional
  sign, or ``NaN`` / ``Infinity``;
* later fields are ignored.

Everything here is a Catalyst expression, so validation runs inside
whole-stage code generation next to the scan, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the JVM's String.trim: U+0000 .. U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Whole signed decimal integer.
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+$"
# Signed decimal or scientific number, or NaN / Infinity with optional sign.
TEMPERATURE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# Reasons a line is set aside, in the order they are tested.
REASON_NULL = "null_value"
REASON_FIELDS = "too_few_fields"
REASON_TIMESTAMP = "bad_timestamp"
REASON_TEMPERATURE = "bad_temperature"


def decode_utf8(binary: Column) -> Column:
    """Decode a binary message value as UTF-8 text, replacing bad bytes."""
    return F.make_valid_utf8(binary.cast("string"))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def reading_stages(text: Column) -> list[dict[str, Column]]:
    """Parse a reading line as a sequence of projection stages.

    Each stage is a mapping of new column names to expressions over the
    previous stages' columns; apply them with successive ``withColumns``.
    Staging matters for speed: as one nested expression the split, patterns
    and casts would be evaluated once per reference (Catalyst does not share
    subexpressions inside conditional branches); as separate projections
    each is evaluated once per row, and Catalyst keeps the projections
    apart because the expressions are not cheap to repeat.

    The final columns are ``id``, ``timestamp``, ``temperature`` (null unless
    valid) and ``reason`` (null for a valid line, else the first rule the
    line breaks).
    """
    return [
        {"_fields": F.split(F.rtrim(text, F.lit(",")), ",", 4), "_null": text.isNull()},
        {"_n": F.size(F.col("_fields")),
         "_f1": _trimmed(F.get(F.col("_fields"), 0)),
         "_f2": _trimmed(F.get(F.col("_fields"), 1)),
         "_f3": _trimmed(F.get(F.col("_fields"), 2))},
        {"_ts": F.when(F.col("_f2").rlike(TIMESTAMP_PATTERN), F.col("_f2").try_cast("bigint")),
         "_temp": F.when(F.col("_f3").rlike(TEMPERATURE_PATTERN), F.col("_f3").try_cast("double"))},
        {"reason": F.when(F.col("_null"), F.lit(REASON_NULL))
                    .when(F.col("_n") < 3, F.lit(REASON_FIELDS))
                    .when(F.col("_ts").isNull(), F.lit(REASON_TIMESTAMP))
                    .when(F.col("_temp").isNull(), F.lit(REASON_TEMPERATURE))},
        {"id": F.when(F.col("reason").isNull(), F.col("_f1")),
         "timestamp": F.when(F.col("reason").isNull(), F.col("_ts")),
         "temperature": F.when(F.col("reason").isNull(), F.col("_temp"))},
    ]


STAGE_COLUMNS = ["_fields", "_null", "_n", "_f1", "_f2", "_f3", "_ts", "_temp"]


def is_high(temperature: Column, threshold: float = 30.0) -> Column:
    """True when the reading routes high: strictly above the threshold.

    NaN is never high (IEEE comparison); Spark orders NaN above every number,
    so the guard is explicit.  Infinity is high.
    """
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def route_label(temperature: Column, threshold: float = 30.0,
                high: str = "high", low: str = "low") -> Column:
    """``high`` above the threshold, else ``low`` (exactly 30 and NaN are low)."""
    return F.when(is_high(temperature, threshold), F.lit(high)).otherwise(F.lit(low))
