"""Centroid clustering of embedding vectors in exact integer arithmetic.

Vectors are turned into integers first, so every machine and every order of
adding gives the same clusters.  For each pair of centroids the plane halfway
between them has an integer normal and threshold.  A vector's nearest centroid
wins a tournament: the sign of one linear test per round eliminates the farther
of two centroids, and k - 1 tests leave one.  A vector on the plane stays with the
smaller number.  Only the winner's distance is worked out.

Each round reads the vectors once.  Tasks hand on one sum per cluster and
component, so what reaches the driver depends on the number of clusters alone.

Vectors of another length, or with a null, NaN or infinite component, are left
out.  Rows that repeat an id are clustered each.  With fewer vectors than clusters
each vector starts one.  Components beyond 2^27 in size are held at that size, so
that squared distances fit 64 bits.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import staged, table

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 40, 5, 64, 256, 2
LARGEST = 2 ** 27


def usable(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding) of the vectors with the right length and finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.where((F.size("embedding") == dimensions) & finite)


def integers(embeddings: np.ndarray, scale: int = SCALE) -> np.ndarray:
    return np.clip(np.floor(scale * embeddings), -LARGEST, LARGEST).astype(np.int64)


class Tournament:
    """Planes between all pairs of centroids, to find the nearest one by signs."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        # [i, j]: a vector x is nearer to j than to i where normal . x > threshold.
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of ``x`` and its squared distance."""
        winner = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", x, self.normals[:, rival][winner])
            winner[side > self.thresholds[:, rival][winner]] = rival
        away = x - self.centroids[winner]
        return winner, np.einsum("nd,nd->n", away, away)


def _batches(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), integers(batch.column(1).flatten().to_numpy().reshape(-1, dimensions))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded id has the smallest digest, as integers."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(digest.alias("digest"), "embedding").orderBy("digest", "embedding").limit(k).collect()
    return integers(np.array([r["embedding"] for r in rows], float)) if rows else np.empty((0, 0), np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of the vectors nearest to each."""
    k, dimensions = centroids.shape
    tournament = vectors.sparkSession.sparkContext.broadcast(Tournament(centroids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), np.int64)  # the last column counts
        for _, x in _batches(batches, dimensions):
            winner, _ = tournament.value.nearest(x)
            for cluster in np.unique(winner):
                members = x[winner == cluster]
                sums[cluster, :-1] += members.sum(axis=0)
                sums[cluster, -1] += len(members)
        place = np.arange(sums.size)
        filled = np.repeat(sums[:, -1] > 0, dimensions + 1)
        yield pa.RecordBatch.from_pydict({"place": place[filled], "total": sums.ravel()[filled]})

    totals = vectors.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r["place"]: int(r["total"]) for r in totals.collect()}  # k * (dimensions + 1) numbers at most
    out = centroids.copy()
    for cluster in range(k):
        row = cluster * (dimensions + 1)
        if row in found:
            out[cluster] = [found[row + i] // found[row + dimensions] for i in range(dimensions)]
    return out


def clusters(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
             dimensions: int = DIMENSIONS) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256."""
    spark, vectors = vectors.sparkSession, usable(vectors, dimensions)
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    tournament = spark.sparkContext.broadcast(Tournament(centroids) if len(centroids) else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _batches(batches, dimensions):
            winner, distance = tournament.value.nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(winner.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = staged(vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    described = spark.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                      "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable vector of the embeddings table."""
    return clusters(table(spark, data_dir, "embeddings"))
