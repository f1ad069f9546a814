"""Helpers shared by the text operators: tables, staging and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import scratch_path as scratch_folder
from sensorflow.session import staged

__all__ = ["id_remainder", "map_columns", "scratch_folder", "staged", "table"]

#: Rows handed to a per-batch function at once; bounds a task's Python memory
#: to this many texts, whatever size Spark's own Arrow batches have.
BATCH_ROWS = 1024

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Byte table that lower-cases A-Z only, as the word rules ask.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: the fold of a document."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(modulus)


def map_columns(df: DataFrame, schema: pa.Schema,
                start: Callable[[], Callable[..., dict[str, list]]], rows: int = BATCH_ROWS) -> DataFrame:
    """Run a Python function over column batches inside Spark's tasks.

    ``start()`` is called once per task and returns a function that takes the
    columns of ``df`` as lists, in order and at most ``rows`` long, and returns
    the output columns by name.
    """
    ddl = ", ".join(f"`{f.name}` {_sql_type(f.type)}" for f in schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                out = work(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return df.mapInArrow(run, ddl)


def _sql_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{_sql_type(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return "struct<" + ", ".join(f"{f.name}: {_sql_type(f.type)}" for f in kind) + ">"
    return {pa.int64(): "bigint", pa.int32(): "int", pa.float64(): "double", pa.string(): "string",
            pa.binary(): "binary", pa.bool_(): "boolean"}[kind]
