"""Boilerplate lines by how many of a site's pages carry them.

For each host, a line's frequency is the number of the host's pages that
contain it divided by the number of the host's pages.  Lines above the
boilerplate ratio are dropped from all pages of that host.  Pages with the same
text count once, so a page that was crawled many times doesn't lose its text.

Everything is DataFrame expressions.  Lines travel as 64-bit keys and are
counted before the last shuffle, so a common line or a host with a third of all
pages costs one row per task.  What is dropped per host is bounded: with ratio
r, at most 1/r times the mean number of lines per page.

Lines are compared without surrounding spaces; blank lines are kept.  Null
texts stay null.  Pages without a host form a host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import staged, table

#: A line on more than this share of a host's pages is boilerplate ...
BOILERPLATE_RATIO = 0.05
#: ... if at least so many pages have it.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): keys of the boilerplate lines of each host that has any.

    ``pages`` has the columns host and text.
    """
    inked = F.filter(_lines(F.col("text")), lambda line: F.trim(line) != "")
    # One key per distinct line, and a null for the page itself.
    keys = F.array_append(F.array_distinct(F.transform(inked, _key)), F.lit(None).cast("bigint"))
    seen = pages.where("text is not null").select("host", F.xxhash64("text").alias("page"), F.explode(keys).alias("line"))
    counts = staged(seen.distinct().groupBy("host", "line").agg(F.count("*").alias("pages"))
                    .where(F.col("pages") >= min_pages), "line-counts")
    totals = counts.where("line is null").select("host", F.col("pages").alias("total"))
    return (counts.where("line is not null").join(totals, "host")
            .where(F.col("pages") > ratio * F.col("total"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and two columns:
    n_lines (before) and n_dropped."""
    name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    drop = boilerplate(docs.select(name.alias("host"), "text"), ratio, min_pages)
    drop = drop.select(F.col("host").alias("_host"), F.col("lines").alias("_drop"))
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("_drop", _key(line)))
    joined = docs.join(drop, name == F.col("_host"), "left").withColumn(
        "_kept", F.when(F.col("_drop").isNull(), _lines(F.col("text"))).otherwise(kept))
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))
    return joined.select(
        *[F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n")).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("bigint").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines - F.size("_kept")).cast("bigint").alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their boilerplate lines gone and n_chars brought up to date."""
    cleaned = drop_boilerplate(docs).drop("n_lines", "n_dropped")
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.coalesce(length, F.col("n_chars"))).select(*docs.columns)
