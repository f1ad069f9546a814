"""Document quality: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (length, shares of
symbols, capitals, digits and pipes, word shape, repetition).  For good and
for bad documents a mean and a covariance are estimated; covariances are
shrunk towards the diagonal of the pooled one.  A text's score is the
probability of the good class from the difference of the two Gaussian log
densities, with Mahalanobis distances taken by Cholesky factors that are
computed once.

The class sums run in Spark over all labelled rows; only their totals, a few
hundred numbers, reach the driver.  Null texts count as empty.  If the
training rows hold only one class, or none, every text scores the share of
good rows (0.5 without rows).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import id_remainder, map_columns, staged, table

FEATURES = ("length", "symbols", "capitals", "digits", "pipes", "word_length", "short_words",
            "word_variety", "line_variety", "words_per_stop", "other")

#: Scores from here on count as good quality.
THRESHOLD = 0.7

_BYTES = np.arange(256)
_CLASSES = np.stack([np.isin(_BYTES, list(group)) for group in (
    b"!\"#$%&*+/<=>?@[\\]^_`{}~",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"|",
    b".",
    b"abcdefghijklmnopqrstuvwxyz",
)]).astype(np.float64)
_LINE = re.compile(r"[\n\r]+")


def text_features(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of FEATURES."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n_words, n_bytes = len(words), max(len(raw), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    symbols, capitals, digits, pipes, stops, small = _CLASSES @ counts
    lines = [x for x in _LINE.split(text or "") if x]
    inked = max(sum(map(len, words)), 1)
    share = lambda part, whole: float(np.sqrt((part + 0.5) / (whole + 1.0)))
    return [
        float(np.log1p(n_bytes)),
        share(symbols, inked),
        share(capitals, capitals + small),
        share(digits, inked),
        share(pipes, n_words),
        float(np.log((inked + 5.0) / (n_words + 1.0))),
        share(sum(len(w) <= 3 for w in words), n_words),
        float(np.log((len(set(words)) + 1.0) / (n_words + 1.0))),
        share(len(lines) - len(set(lines)), len(lines)),
        float(np.log((n_words + 5.0) / (stops + 1.0))),
        share(n_bytes - counts[:128].sum(), inked),
    ]


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: a mean, a whitening factor and a constant per class."""

    base: float
    means: np.ndarray | None = None
    whiten: np.ndarray | None = None
    constants: np.ndarray | None = None

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.means is None or len(features) == 0:
            return np.full(len(features), self.base)
        bad, good = (c - 0.5 * (((features - m) @ w) ** 2).sum(axis=1)
                     for m, w, c in zip(self.means, self.whiten, self.constants))
        return 1.0 / (1.0 + np.exp(np.clip(bad - good, -500, 500)))


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) for every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("features", pa.list_(pa.float64()))])

    def start():
        return lambda ids, texts: {"doc_id": ids, "features": [text_features(t) for t in texts]}

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on rows of (features, label); rows with a null label are left out."""
    k = len(FEATURES)
    x = [F.col("features")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    rows = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    by = {r["label"]: r for r in rows}
    total = sum(r["n"] for r in rows)
    if len(by) < 2:
        return Discriminant(by[1]["n"] / total if 1 in by else 0.0 if total else 0.5)
    means, covariances = [], []
    for label in (0, 1):
        n, mean = by[label]["n"], np.array(by[label]["sums"]) / by[label]["n"]
        second = np.zeros((k, k))
        for (i, j), value in zip(pairs, by[label]["products"]):
            second[i, j] = second[j, i] = value / n
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    sizes = [by[label]["n"] for label in (0, 1)]
    target = np.diag(np.diag(sum(n * c for n, c in zip(sizes, covariances)) / total) + 1e-4)
    whiten, constants = [], []
    for n, covariance in zip(sizes, covariances):
        # Few rows say little about a covariance, so they are shrunk further.
        weight = shrinkage + (1 - shrinkage) * k / (k + n)
        factor = np.linalg.cholesky((1 - weight) * covariance + weight * target)
        whiten.append(np.linalg.inv(factor).T)
        constants.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return Discriminant(sizes[1] / total, np.array(means), np.array(whiten), np.array(constants))


def fit_documents(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled documents outside the held-out fold."""
    known = labels.where(id_remainder(F.col("doc_id"), 4) != 2).select(
        F.col("doc_id").cast("bigint"), F.col("quality").alias("label"))
    return fit(features.join(known, "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the model fitted on the labels."""
    features = staged(document_features(table(spark, data_dir, "documents")), "quality-features")
    model = fit_documents(features, table(spark, data_dir, "labels"))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def start():
        return lambda ids, rows: {"doc_id": ids, "score": model.scores(np.array(rows, float).reshape(len(ids), -1))}

    return map_columns(features, schema, start).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as good, with the columns they came with."""
    features = staged(document_features(docs), "quality-features")
    model = fit_documents(features, table(spark, data_dir, "labels"))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        rows = np.array([text_features(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.scores(rows))

    return docs.where(score(F.col("text")) >= THRESHOLD)
