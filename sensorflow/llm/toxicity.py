"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary holds the words that ordinary text uses most.  The other holds
the same words and, before them, those that toxic text uses far more often than
ordinary text does.  A window is one word; it is compressed with each dictionary,
repeated a few times because zstandard stores very short inputs as they are.  How many bytes
per letter the toxic dictionary saves is the window's distance.  A text is
judged by how many of its windows pass each of several thresholds, and a logistic
fit on labelled texts turns these counts into a probability.

Dictionaries and thresholds are fitted on a bounded sample of labelled
documents (``sample`` per class); every document is scored on its whole text.
Null texts count as empty.  Without labelled rows of both classes every text
scores the share of toxic rows (0 without rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import id_remainder, map_columns, staged, table
from sensorflow.llm.decontamination import normal_words

#: Labelled documents of each class that the fit may use at most.
SAMPLE = 10_000
#: Bytes of toxic words and number of ordinary words in the dictionaries.
TOXIC_BYTES, ORDINARY_WORDS = 3000, 700
#: A toxic word is in this share of toxic texts and so many times rarer elsewhere.
LEAST_SHARE, LEAST_RATIO = 0.012, 8
REPEATS = 6
STEPS = np.array([0.3, 0.4, 0.5, 0.6, 0.7])
#: Windows whose distance a task remembers; beyond that it starts afresh.
CACHED_WINDOWS = 600_000


class Distance:
    """Bytes per letter that the toxic dictionary saves on a word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=14, chain_log=13, hash_log=13, search_log=5, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.ordinary, self.toxic = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for content in (ordinary, toxic + ordinary))
        self.known: dict[bytes, float] = {}

    def windows(self, text: str | None) -> np.ndarray:
        words, known = normal_words(text), self.known
        if len(known) > CACHED_WINDOWS:
            known.clear()
        for word in set(words).difference(known):
            window = (b" " + word) * REPEATS + b" "
            known[word] = (len(self.ordinary(window)) - len(self.toxic(window))) / (len(word) + 1)
        return np.array([known[w] for w in words])

    def features(self, text: str | None) -> np.ndarray:
        saved = self.windows(text)
        passed = (saved[:, None] >= STEPS).sum(axis=0)
        n = max(len(saved), 1)
        return np.concatenate(([saved.max(initial=0.0), np.log(n), saved.sum() / n], np.log1p(passed), np.sqrt(passed / n)))


@lru_cache(maxsize=1)
def _distance(toxic: bytes, ordinary: bytes) -> Distance:
    """Kept by a Python worker for all its tasks with the same dictionaries."""
    return Distance(toxic, ordinary)


@dataclass(frozen=True)
class Model:
    base: float
    toxic: bytes = b""
    ordinary: bytes = b""
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0

    def scorer(self):
        """A function from texts to probabilities, made once per task."""
        if self.weights is None:
            return lambda texts: [self.base] * len(texts)
        distance = _distance(self.toxic, self.ordinary)

        def score(texts):
            rows = np.array([distance.features(t) for t in texts]).reshape(len(texts), len(self.weights))
            logits = (rows - self.centre) / self.scale @ self.weights + self.bias
            return (1.0 / (1.0 + np.exp(-np.clip(logits, -500, 500)))).tolist()

        return score


def word_counts(sample: DataFrame) -> DataFrame:
    """In how many texts of each label a word occurs."""
    schema = pa.schema([("toxic", pa.int32()), ("word", pa.binary())])

    def start():
        def work(labels, texts):
            pairs = [(label, word) for label, text in zip(labels, texts) for word in set(normal_words(text))]
            return {"toxic": [p[0] for p in pairs], "word": [p[1] for p in pairs]}

        return work

    return map_columns(sample.select("toxic", "text"), schema, start).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """Weights of a ridge logistic regression, the bias last."""
    rows = np.c_[rows, np.ones(len(rows))]
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, rows.T @ (p - labels) + ridge * weights)
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` labelled documents of each class."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    base = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    if len(sizes) < 2:
        return Model(base)
    mixed = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("toxic = 1").orderBy(*mixed).limit(sample).union(known.where("toxic = 0").orderBy(*mixed).limit(sample))
    texts = staged(docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    seen = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return Model(base)
    counts = staged(word_counts(texts).where("bad + good > 2"), "toxicity-words")
    share, other = F.col("bad") / seen[1], (F.col("good") + 1) / seen[0]
    telling = counts.where((share >= LEAST_SHARE) & (share > LEAST_RATIO * other) & (F.length("word") > 2)).orderBy(
        F.desc(F.col("bad") * F.log(share / other)), "word").limit(TOXIC_BYTES)
    toxic, size = [], 0
    for row in telling.collect():
        if size < TOXIC_BYTES:
            toxic.append(bytes(row["word"]))
            size += len(row["word"]) + 1
    usual = [bytes(r["word"]) for r in counts.orderBy(F.desc("good"), "word").limit(ORDINARY_WORDS).collect()]
    # The most telling words come last, nearest to the text that is compressed.
    toxic, usual = (b" " + b" ".join(reversed(words)) + b" " for words in (toxic, usual))

    schema = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.float64()))])

    def start():
        distance = _distance(toxic, usual)
        return lambda labels, texts: {"toxic": labels, "features": [distance.features(t).tolist() for t in texts]}

    rows = map_columns(texts.select("toxic", "text"), schema, start).collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = logistic((x - centre) / scale, y)
    # The sample holds other shares of the classes than the labels do.
    shift = np.log(sizes[1] / sizes[0]) - np.log(seen[1] / seen[0])
    return Model(base, toxic, usual, centre, scale, weights[:-1], float(weights[-1] + shift))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the model fitted on the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def start():
        score = model.scorer()
        return lambda ids, texts: {"doc_id": ids, "score": score(texts)}

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
