"""Importance resampling of documents towards a target text collection.

Features are runs of one or two words, hashed into buckets.  A bucket's gain tells
how much more frequent it is in the target than in the documents, on a
logarithmic scale in thousandths.  A document's weight is the mean gain of its
features, and documents are drawn without replacement by weight plus Gumbel noise,
so the highest scores are a random sample in proportion to the exponentiated
weights.

Weights are summed in bit slices.  A document's bucket counts are written as bit
planes, each one long integer with a bit per bucket, and so are the gains, in
two's complement.  ANDing two planes and counting the bits gives how often both
have a bit set; those counts times their powers of two add up to the exact sum.

Null texts have no features and a weight of zero.  Repeated rows count as often as
they occur.  Draws among equal scores go to the smaller id.  Empty tables give no
rows, and an empty target makes rare buckets gain most.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import map_columns, staged, table
from sensorflow.llm.decontamination import normal_words

BUCKETS = 10_000
#: Documents with fewer words aren't drawn.
LEAST_WORDS = 20
PERCENT, SEED = 25, 7


def features(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of all single words and pairs of neighbours, repeats included."""
    single = list(map(crc32, words))
    # A pair's checksum continues that of its first word.
    pairs = map(crc32, b"\0 ".join(words).split(b"\0")[1:], single)
    found = np.fromiter(chain(single, pairs), np.uint32, max(2 * len(words) - 1, 0))
    return (found % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``texts`` in each bucket; tasks hand on one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += np.bincount(features(normal_words(text.as_py()), buckets), minlength=buckets)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": seen[filled]})

    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in rows.collect():  # a row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and source, in thousandths."""
    s_all, t_all, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> list[int]:
    """The lowest ``bits`` bit planes of ``values``, each as one long integer."""
    return [int.from_bytes(np.packbits((values & 1 << b).astype(bool), bitorder="little").tobytes(), "little")
            for b in range(bits)]


class GainPlanes:
    """Signed gains as bit planes: the last one counts negative."""

    def __init__(self, values: np.ndarray):
        bits = int(np.abs(values).max()).bit_length() + 1
        powers = [1 << b for b in range(bits - 1)] + [-(1 << bits - 1)]
        self.planes = list(zip(bit_planes(values, bits), powers))
        self.buckets = len(values)

    def total(self, found: np.ndarray) -> int:
        """Sum of the gains of all features in ``found``."""
        if not len(found):
            return 0
        counts = np.bincount(found, minlength=self.buckets)
        most = int(counts.max())
        slices = bit_planes(counts.astype(np.min_scalar_type(most)), most.bit_length())
        return sum(power * sum((plane & held).bit_count() << b for b, held in enumerate(slices))
                   for plane, power in self.planes)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighted(docs: DataFrame, values: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight", "score")])
    shared = docs.sparkSession.sparkContext.broadcast(GainPlanes(values))

    def start():
        planes = shared.value

        def work(ids, texts):
            words = [normal_words(t) for t in texts]
            found = [features(w, planes.buckets) for w in words]
            weights = [planes.total(f) // max(len(f), 1) for f in found]
            return {"doc_id": ids, "n_words": [len(w) for w in words], "n_features": [len(f) for f in found],
                    "weight": weights, "score": [w + noise(i, seed) for i, w in zip(ids, weights)]}

        return work

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)


def drawn(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the drawn documents, else null.

    Scores are whole numbers in a narrow range (gains and noise are thousandths of
    logarithms), so their histogram is small however many documents there are.  It
    gives the rank at which each score begins; only documents with the same score
    are then put in order.
    """
    spark, able = scored.sparkSession, F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    histogram = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    draws = percent * sum(n for _, n in histogram) // 100
    before = [0, *accumulate(n for _, n in histogram)]
    begins = [(score, start) for (score, _), start in zip(histogram, before) if start < draws]
    lowest = begins[-1][0] if begins else None
    chosen = able & F.coalesce(F.col("score") >= F.lit(lowest), F.lit(False))
    order = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = (scored.where(chosen).join(F.broadcast(spark.createDataFrame(begins, "score bigint, begins bigint")), "score")
              .withColumn("rank", (F.col("begins") + order).cast("bigint")).drop("begins")
              .withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank"))))
    return ranked.unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("bigint")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_words, n_features, weight, score and rank."""
    values = gains(bucket_counts(docs), bucket_counts(target))
    return drawn(staged(weighted(docs, values, seed), "importance"), percent)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents towards the benchmark's language."""
    return resampled(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
