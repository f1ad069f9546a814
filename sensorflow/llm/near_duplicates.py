"""Near-duplicate documents by fast similarity sketching.

A document is its set of distinct word shingles.  Its sketch has a fixed number
of coordinates, filled in rounds: in each round every shingle is hashed to one
bin and bids a value that is lower the earlier the round, and a bin keeps the
lowest bid.  After as many random rounds as there are bins, one more round per
bin makes all shingles bid for it, so every coordinate is filled.  Two sketches
agree in a coordinate with a probability equal to the sets' similarity.

Coordinates are joined into bands; documents that share a band are candidates,
and each link is confirmed on the full sets.  Documents with equal sets are one
node from the start, and within a band all documents are first compared with the
smallest id only, so a large group of copies costs one comparison per copy, not
one per pair.  Where documents that share a band are not connected yet, they are
compared block by block.

With 40 bands of 6 rows a pair at the least similarity of 0.8 is missed with a
probability of 5e-6.  Null and empty texts have no shingles and no links.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import LOWER_ASCII, map_columns, staged, table

SHINGLE_WORDS = 4
#: Least similarity of linked documents, in percent.
PERCENT = 80
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: Documents of a family that are compared with those of another block at once.
BLOCK = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    hashes = mixed(np.add.reduceat(letters * powers[place], starts))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        joined = mixed(joined * _BASE + hashes[i:i + len(joined)])
    return np.unique(joined)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The set's sketch: ``bins`` values, all filled unless the set is empty."""
    empty = np.iinfo(np.uint64).max
    out = np.full(bins, empty)
    # So many rounds at once that most sets need no second block; a later round
    # never outbids an earlier one, so rounds beyond the last needed do no harm.
    first, step = 0, 1 + 8 * bins // max(len(elements), 1)
    while len(elements) and first < 2 * bins and out.max() == empty:
        rounds = np.arange(first, min(first + step, 2 * bins), dtype=np.uint64)[:, None]
        values = mixed(elements[None, :] ^ mixed(rounds * _BASE + _MIX[2]))
        chosen = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32)
        if first + step > bins:
            chosen = np.where(rounds < bins, chosen, rounds - np.uint64(bins))
        bids = (rounds << np.uint64(50)) | (values >> np.uint64(14))
        np.minimum.at(out, chosen.astype(np.int64).ravel(), bids.ravel())
        first += step
    return out


def bands(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per sketch and band of coordinates."""
    parts = sketches.reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(parts), 1))
    for row in range(ROWS):
        keys = mixed(keys * _BASE + parts[:, :, row])
    return keys.view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, bands): content is a digest of the set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def start():
        def work(ids, texts):
            sets = [shingles(t) for t in texts]
            keys = bands(np.array([sketch(s) for s in sets]))
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets],
                    "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [k if len(s) else None for s, k in zip(sets, keys)]}

        return work

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles) of the documents that ``ids`` names."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def start():
        return lambda ids, texts: {"id": ids, "shingles": [shingles(t).view(np.int64) for t in texts]}

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    return map_columns(texts.join(ids, "id", "left_semi"), schema, start).dropDuplicates(["id"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.least(F.size("of_a"), F.size("of_b")) * 100 >= percent * F.greatest(F.size("of_a"), F.size("of_b")))
            .where(both * 100 >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) of all linked ids; a component is named by its least id.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its least neighbour, then each node and its smaller neighbours
    are.  The links then lead from every node straight to its component.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = staged(smaller.select("e.*").where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def block_links(rows: pa.Table, percent: int = PERCENT) -> pa.Table:
    """Links between documents of one block that aren't connected yet.

    Counts the shingles that each two documents share as a matrix product, over a
    slice of the shingles at a time.
    """
    ids, component = rows["id"].to_numpy(), rows["component"].to_numpy()
    sets = rows["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    _, place, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, wanted = np.repeat(np.arange(len(ids)), sizes), times[place] > 1
    # Shingles that only one document has are left out; the others are numbered anew.
    owner, place = owner[wanted], (np.cumsum(times > 1) - 1)[place[wanted]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 8192):
        part = slice(*np.searchsorted(place, (first, first + 8192)))
        has = np.zeros((len(ids), 8192), np.float32)
        has[owner[part], place[part] - first] = 1
        shared += has @ has.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    a, b = np.nonzero(similar & (component[:, None] < component[None, :]))
    return pa.table({"a": ids[a], "b": ids[b]})


def remaining_links(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a band but no path of known links.

    All bands with the same first document are one family.  A family is dealt
    into blocks, and each two blocks are compared in a task of their own, so
    neither a row per pair nor a whole family is ever in one place.
    """
    placed = members.select("hub", "id").distinct().join(found, "id", "left").select(
        "hub", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                      F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("x < y")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = placed.join(split.select("hub", "blocks"), "hub").withColumn("own", own).select(
        "hub", "id", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = pairs.select("hub", "id", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return dealt.join(sets, "id").groupBy("hub", "one", "two").applyInArrow(
        lambda rows: block_links(rows, percent), "a bigint, b bigint")


def groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    sketches = staged(sketched(docs), "sketches")
    same = staged(sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id")), "same-sets")
    nodes = sketches.select(F.col("doc_id").alias("id"), "bands").join(same.select("id"), "id", "left_semi").dropDuplicates(["id"])
    in_band = nodes.select("id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = staged(in_band.join(shared.select("band", "hub"), "band"), "bands")
    near = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    sets = staged(shingle_sets(docs, members.select("id").distinct()), "shingles")
    links = staged(confirmed(near, sets, percent), "near-links")
    found = components(links)

    found = components(links.union(remaining_links(members, found, sets, percent)))

    named = same.join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    placed = sketches.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return groups(table(spark, data_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group, with all its columns.

    Rows that repeat an id are one document, of which one row stays."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    single = single.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
    return single.join(groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
