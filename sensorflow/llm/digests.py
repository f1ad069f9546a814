"""Document fingerprints from statistically improbable features.

Every window of 64 bytes has an entropy; the rarer its entropy level is over the
whole corpus, the higher the window ranks.  A window is a feature if it is the
rarest one in many of the neighbourhoods it lies in.  Features are hashed into
Bloom filters, a new filter following when one is full, and the chained filters
are the fingerprint.  Two fingerprints are compared by the bits their filters
share beyond what chance explains.

Equal texts have equal fingerprints.  A text shorter than a window is one
feature.  A null text counts as empty; an empty text has an empty fingerprint,
whose likeness is 1 to another empty one and 0 to any other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import BATCH_ROWS, map_columns, table

WINDOW = 64
#: Neighbouring windows that compete, and how often a feature must win.
NEIGHBOURS, LEAST_WINS = 64, 16
LEVELS = 256
FILTER_BYTES, FILTER_FEATURES, HASHES = 256, 160, 5

_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(np.int64)
_STEPS = np.diff(_TERMS)
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``data``, in LEVELS steps from 0 to 6 bits.

    A window differs from the one before it by two bytes, so only the counts of
    the byte that leaves and of the one that enters are needed.
    """
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = data[distance:] == data[:-distance]
        after[:-distance] += same
        before[distance:] += same
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    change = _STEPS[before[WINDOW:]] - _STEPS[after[:-WINDOW]]
    terms = first + np.concatenate(([0], np.cumsum(change)))
    return ((_TERMS[WINDOW] - terms) * (LEVELS - 1) // _TERMS[WINDOW]).astype(np.uint8)


def all_levels(texts: list[str | None], together: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's bytes and window levels.

    Short texts are put end to end, because one long array is much faster than
    many short ones; windows that span two texts are left out again.  Texts of
    less than a window are filled up with zeros.
    """
    group: list[np.ndarray] = []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        group.append(np.frombuffer(raw.ljust(WINDOW if raw else 0, b"\0"), np.uint8))
        if i == len(texts) - 1 or sum(map(len, group)) >= together:
            joined = np.concatenate(group)
            levels = entropy_levels(joined) if len(joined) else np.empty(0, np.uint8)
            at = 0
            for data in group:
                yield data, levels[at:at + max(len(data) - WINDOW + 1, 0)]
                at += len(data)
            group = []


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, the rarest first, over all texts."""
    schema = pa.schema([("level", pa.int64()), ("windows", pa.int64())])

    def start():
        def work(texts):
            counts = np.zeros(LEVELS, np.int64)
            for _, levels in all_levels(texts):
                counts += np.bincount(levels, minlength=LEVELS)
            seen = np.flatnonzero(counts)
            return {"level": seen.tolist(), "windows": counts[seen].tolist()}

        return work

    seen = map_columns(docs.select("text"), schema, start).groupBy("level").agg(F.sum("windows").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for row in seen:
        counts[row["level"]] = row["n"]
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def features(data: np.ndarray, levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in text order, each once."""
    order = ranks[levels].astype(np.int64) << 40 | np.arange(len(levels))
    least, width = order, 1
    wanted = min(NEIGHBOURS, len(order))
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    wins = np.bincount(least & ((1 << 40) - 1), minlength=len(order))
    chosen = np.flatnonzero(wins >= LEAST_WINS)
    if not len(chosen):
        chosen = np.array([order.min() & ((1 << 40) - 1)])
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view(np.uint64)
    hashes = np.full(len(chosen), _ODD[0])
    for column in windows.T:
        hashes = (hashes ^ column) * _ODD[1]
        hashes ^= hashes >> np.uint64(29)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def digests(texts: list[str | None], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's chained Bloom filters, one per row."""
    return [_filters(features(data, levels, ranks)) if len(data) else np.empty((0, FILTER_BYTES), np.uint8)
            for data, levels in all_levels(texts)]


def _filters(found: np.ndarray) -> np.ndarray:
    bits = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BYTES * 8), bool)
    chain = np.arange(len(found)) // FILTER_FEATURES
    for i in range(HASHES):
        bits[chain, ((found * _ODD[2 + i]) >> np.uint64(53)).astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    if (len(one), one.tobytes()) > (len(two), two.tobytes()):
        one, two = two, one
    ones, twos = np.bitwise_count(one).sum(axis=1), np.bitwise_count(two).sum(axis=1)
    total = 0.0
    for row, size in zip(one, ones):
        shared = np.bitwise_count(two & row).sum(axis=1)
        chance = size * twos / (FILTER_BYTES * 8)
        most = np.minimum(size, twos)
        total += size * max(((shared - chance) / np.maximum(most - chance, 1e-9)).max(), 0.0)
    return float(min(total / ones.sum(), 1.0))


def with_successor(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of doc_id, sorted, with each range followed by
    the first document of the next range (after the last range: of the first).

    Returns (slice, tail, doc_id, text); tail marks those followers.  Texts are
    shuffled once; only one id per range reaches the driver.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63))
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", key.alias("key"))
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in docs.approxQuantile("key", [i / slices for i in range(1, slices)], 0.2 / slices)})
    bounds = F.array(*[F.lit(c).cast("bigint") for c in cuts])
    part = F.size(F.filter(bounds, lambda cut: cut <= F.col("key")))
    docs = docs.withColumn("slice", part)
    heads = sorted((r["slice"], r["key"]) for r in docs.groupBy("slice").agg(F.min("key").alias("key")).collect())
    if not heads:
        return docs.select("slice", F.lit(0).alias("tail"), "doc_id", "text")
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    follows = F.create_map(*[F.lit(x).cast("bigint" if i % 2 == 0 else "int") for pair in before.items() for i, x in enumerate(pair)])
    tails = docs.where(F.col("key").isin(list(before))).groupBy("key").agg(F.min("text").alias("text")).select(
        follows[F.col("key")].alias("slice"), F.lit(1).alias("tail"), F.col("key").alias("doc_id"), "text")
    return (docs.select("slice", F.lit(0).alias("tail"), "doc_id", "text").union(tails)
            .repartition(slices, "slice").sortWithinPartitions("slice", "tail", "doc_id", "text"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, of its edited form, and their likeness."""
    ranks = level_ranks(docs)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, str, np.ndarray]] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                _, tails, ids, texts = (c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns)
                texts = [t or "" for t in texts]
                line = [*waiting, *zip(ids, texts, digests(texts, ranks))]
                # A follower ends its range, so the row after it is no one's successor.
                ends = [False] * len(waiting) + [bool(t) for t in tails]
                pairs = [(one, two) for one, two, end in zip(line, line[1:], ends) if not end]
                waiting = [] if ends[-1] else line[-1:]
                changed = [edited(one[1], two[1]) for one, two in pairs]
                rows = [(doc_id, len(text), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(),
                         base64.b64encode(own.tobytes()).decode(), base64.b64encode(other.tobytes()).decode(),
                         likeness(own, other), likeness(own, following))
                        for ((doc_id, text, own), (_, _, following)), new, other
                        in zip(pairs, changed, digests(changed, ranks))]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    return with_successor(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprints(table(spark, data_dir, "documents"))
