"""Word-count jobs over text lines (``prose_lines``) and documents.

Lines are split on U+0020 only, trailing empty pieces dropped; case,
punctuation, tabs and Unicode stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import split_lines
from sensorflow.operators import sketches, words
from sensorflow.plans.reference_sql import TOKENS_CTE
from sensorflow.sources.tables import read_table

TOKEN_ORDER = ["path", "line_no", "position"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(_lines(spark, data_dir), ["path", "line_no"])


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: path, line_no, position, token."""
    return _tokens(spark, data_dir)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over the whole corpus, empty token included."""
    return words.word_count(_tokens(spark, data_dir))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token per file."""
    return words.word_count(_tokens(spark, data_dir), by=["path"])


def streaming_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final totals of the streaming word count: every non-empty token.

    ``sensorflow.plans.stream_jobs.word_totals_stream`` keeps the same totals incrementally over a
    stream of lines; this is the batch form of its final state.
    """
    return words.word_count(_tokens(spark, data_dir).where(F.col("token") != F.lit("")))


def streaming_word_count(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Running count of each non-empty token in (path, line_no, position)
    order: one row per token with the word's total so far."""
    tokens = _tokens(spark, data_dir).where(F.col("token") != F.lit(""))
    out = words.running_word_count(tokens, TOKEN_ORDER, slices)
    return out.select("path", "line_no", "position", "word", "running_n")


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct tokens (within about 2%)."""
    return _tokens(spark, data_dir).agg(sketches.approx_distinct(F.col("token"), lg_k).alias("distinct_words"))


def approx_word_frequencies(spark: SparkSession, data_dir: str, support: float = 0.001,
                            error: float = 0.0001) -> DataFrame:
    """Frequent words (share >= 0.1%) with counts overestimated by at most
    0.01% of all tokens."""
    return sketches.frequent_items(_tokens(spark, data_dir), support=support, error=error)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over the documents table, each text split into lines first.

    Document ids are unique, so rows equal in every column cannot occur and
    no deduplication shuffle of the (large) texts is needed.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    lines = docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "value"))
    return words.word_count(words.tokenize(lines, ["doc_id", "line_no"]))


# Reference SQL (DuckDB over the raw tables) stating what the jobs return.
TOKENIZE_LINES_SQL = TOKENS_CTE + """
SELECT path, line_no, position, token FROM tokens"""

BATCH_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"""

WORD_COUNT_PER_FILE_SQL = TOKENS_CTE + """
SELECT path, token AS word, count(*) AS n FROM tokens GROUP BY path, token"""

STREAMING_WORD_TOTALS_SQL = TOKENS_CTE + """
SELECT token AS word, count(*) AS n FROM tokens WHERE token <> '' GROUP BY token"""

STREAMING_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT path, line_no, position, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY path, line_no, position) AS running_n
FROM tokens WHERE token <> ''"""

DOCUMENT_WORD_COUNT_SQL = """
WITH docs AS (SELECT DISTINCT * FROM documents WHERE text IS NOT NULL),
lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM docs),
pieces AS (
  SELECT CASE WHEN line = '' THEN [''::VARCHAR]
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM lines)
SELECT token AS word, count(*) AS n FROM (SELECT unnest(parts) AS token FROM pieces) GROUP BY token"""


def word_count_folder(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count every token of all text files under ``input_path`` and write
    the counts as ``(word,n)`` text lines under ``output_path``.  Large files
    are read in splits."""
    counts = words.word_count(words.tokenize(spark.read.text(input_path, lineSep="\n"), []))
    lines = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    counts.select(lines.alias("value")).write.mode("overwrite").text(output_path)
