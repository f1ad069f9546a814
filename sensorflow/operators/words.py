"""Tokens and word counts over text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import split_tokens
from sensorflow.operators import keyed, scan


def tokenize(lines: DataFrame, keep: Sequence[str], line_col: str = "value",
             position: str = "position", token: str = "token") -> DataFrame:
    """One row per token with its 1-based position in the line (empty
    tokens counted)."""
    exploded = lines.select(*keep, F.posexplode(split_tokens(F.col(line_col))).alias("_pos", token))
    return exploded.select(*keep, (F.col("_pos") + F.lit(1)).cast("int").alias(position), token)


def word_count(tokens: DataFrame, by: Sequence[str] = (), token: str = "token") -> DataFrame:
    """Occurrences per distinct token (and per ``by`` group); the empty
    token counts like any other.  Partial counts are combined map-side, so
    a very frequent word costs one row per input split in the shuffle."""
    return tokens.groupBy(*by, F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(tokens: DataFrame, order: Sequence[str], slices: int | None = None, token: str = "token",
                       out: str = "running_n") -> DataFrame:
    """Number of occurrences of each token at or before it in ``order``."""
    rows = scan.sliced(tokens.withColumnRenamed(token, "word"), ["word"], order, slices)
    return keyed.positions(rows, ["word"], order).withColumnRenamed(keyed.IDX, out)
