"""Text files as lines: batch reads, and landing folders read as a stream.

Lines keep their file path and 1-based line number, which fix their order
and make a file dropped twice recognizable.  Line breaks are LF; a CR before
it stays in the line, as the reading jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "path string, line_no bigint, value string"


def _numbered(whole: DataFrame) -> DataFrame:
    """Split whole-file texts into numbered lines.  A final line break does
    not start an extra empty line."""
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return whole.select(
        F.col("_metadata.file_path").alias("path"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
    ).select("path", (F.col("pos") + F.lit(1)).cast("bigint").alias("line_no"), "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: ``path, line_no, value``.

    A large file is read in splits by several tasks.  Each split counts its lines, and
    a line's number is its place in the split plus the lines of the file's earlier
    splits.  Blank lines are kept.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"), "value",
        F.monotonically_increasing_id().alias("_at"))  # rises by one from line to line of a split
    splits = lines.groupBy("path", "_split").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    counted = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    return lines.join(counted, ["path", "_split"]).select(
        "path", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "value")


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files dropped into ``folder`` as a stream of numbered lines.

    Each new file is read once, whole, in the micro-batch that discovers it;
    the checkpoint records which files were read, so a restart neither loses
    nor repeats a file.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _numbered(reader.text(folder, wholetext=True))
