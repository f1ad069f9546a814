"""Routing rows by a condition, and merging routes back together.

A route is a tag column rather than separate streams, so one scan feeds
every route and no data is copied until a route is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import is_high


def tag_route(df: DataFrame, threshold: float = 30.0, value: str = "temperature",
              high: str = "high", low: str = "low", out: str = "route") -> DataFrame:
    """Add ``route``: ``high`` when value > threshold, else ``low``."""
    return df.withColumn(out, F.when(is_high(F.col(value), threshold), F.lit(high)).otherwise(F.lit(low)))


def tag_routes(df: DataFrame, routes: dict[str, Column], out: str = "tags") -> DataFrame:
    """Add ``tags``, the array of every route name whose predicate holds."""
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()]),
                    lambda t: t.isNotNull())
    return df.withColumn(out, tags)


def select_routes(df: DataFrame, names: Sequence[str], route: str = "route") -> DataFrame:
    """Keep rows whose route (a string, or an array of tags) is among ``names``."""
    col_type = df.schema[route].dataType.simpleString()
    if col_type.startswith("array"):
        return df.where(F.arrays_overlap(F.col(route), F.array(*[F.lit(n) for n in names])))
    return df.where(F.col(route).isin(list(names)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one schema by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def connect_map(first: DataFrame, second: DataFrame, first_cols: Sequence[str], second_cols: Sequence[str],
                out: str, first_value: str, second_value: str) -> DataFrame:
    """Map two inputs onto one schema, tagging each with a constant.

    Rows are not matched with each other: this is a union of two
    projections, not a join.
    """
    a = first.select(*first_cols, F.lit(first_value).alias(out))
    b = second.select(*second_cols, F.lit(second_value).alias(out))
    return a.unionByName(b)
