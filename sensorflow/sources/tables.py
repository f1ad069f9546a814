"""Locate and read the raw tables.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Batch reads go through ``spark.read.parquet`` so column pruning
and filter push-down reach the scan.  Streaming reads watch the folder and
pick only that table's files, with the schema taken from the batch reader so
nothing is inferred per micro-batch.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


#: Rows of a table that one task sorts or groups.
PART_ROWS = 250_000


def parts(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Number of parts in which to shuffle a table's rows; None leaves a table that
    is small for the cluster to the session's settings.

    It follows the table's size, so a task's share of the rows, and the memory that it
    needs to sort or group them, stay the same however large the table is.  The rows are
    counted from the file footers.
    """
    rows = spark.read.parquet(table_path(data_dir, name)).count()
    wanted = math.ceil(rows / PART_ROWS)
    return wanted if wanted > spark.sparkContext.defaultParallelism else None


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Batch read of one table.

    With ``spread``, a table stored in fewer input splits than the cluster
    has cores (a small file, one large row group) is spread round-robin so
    the per-row work after the scan uses every core.  A large table has many
    splits already and is left as scanned: no shuffle is added.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return spread_if_narrow(df, key=path) if spread else df


# Split counts already looked up, per application and path: finding them
# plans the scan, which is worth doing once per table, not once per job.
_SPLITS: dict[tuple[str, str], int] = {}


def spread_if_narrow(df: DataFrame, key: str | None = None) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer
    partitions than that; otherwise return it unchanged."""
    sc = df.sparkSession.sparkContext
    cache_key = (sc.applicationId, key) if key else None
    splits = _SPLITS.get(cache_key) if cache_key else None
    if splits is None:
        splits = df.rdd.getNumPartitions()
        if cache_key:
            _SPLITS[cache_key] = splits
    if splits < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table.

    ``<name>.parquet`` may be one file or a folder of part files, in any store
    that Spark reads.  Each file is an atomic unit of a micro-batch.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A path without a pattern would have to be a folder.
    return reader.parquet(path.removesuffix(".parquet") + "[.]parquet")
