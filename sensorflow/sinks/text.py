"""Labelled text output: ``label> record`` lines, one folder per label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_labelled_lines(df: DataFrame, path: str, label_col: str = "label", line_col: str = "line",
                         mode: str = "append") -> None:
    """Write the ``line`` column as text, partitioned by label
    (``path/label=high/part-*.txt``).  Writes stay parallel."""
    df.select(F.col(line_col).alias("value"), label_col).write.mode(mode).partitionBy(label_col).text(path)


def labelled_lines_stream(df: DataFrame, path: str, checkpoint: str, label_col: str = "label",
                          line_col: str = "line"):
    """Start a streaming text sink partitioned by label; returns the query."""
    return (df.select(F.col(line_col).alias("value"), label_col).writeStream.format("text")
            .partitionBy(label_col).option("checkpointLocation", checkpoint).start(path))


def with_label(df: DataFrame, label: str | None, line_col: str = "line") -> DataFrame:
    """Prefix each line with ``label> `` the way labelled prints look."""
    if not label:
        return df
    return df.withColumn(line_col, F.concat(F.lit(f"{label}> "), F.col(line_col)))
