"""Centroid clustering of integer vectors; each vector finds its nearest centroid by the threshold algorithm.

Every dimension has a list of the centroids sorted by their value there. From a vector's own value
each list is walked outward, so that after some steps every centroid not met yet is at least as far in
every dimension as that dimension's frontier. Centroids are measured in full when first met. The walk
ends when the frontiers' squared distances sum to strictly more than the best full distance: no other
centroid can be nearer or as near.

The centroids are few and travel with the functions; vectors are only read. Sums per centroid and
dimension leave each task, so a centroid that holds most of all vectors costs no more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm.shared import map_batches, saved
from fieldstone.llm.vectors import doubles, matrix
from fieldstone.sources.tables import read_table

#: Beyond this size a component's squared differences, summed over a vector, may not fit a long.
LARGEST = 1 << 26
FAR = np.int64(1) << 60
STEP = 2048


class SortedCentroids:
    """Centroids (a row each) with their sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number if tied, and its squared distance."""
        best, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for a in range(0, len(vectors), STEP):
            best[a:a + STEP], distance[a:a + STEP] = self._nearest(vectors[a:a + STEP])
        return best, distance

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dims = self.centroids.shape
        columns = np.arange(dims)
        right = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in columns], axis=1)
        left = right - 1
        best, distance = np.full(len(vectors), k), np.full(len(vectors), FAR)
        met = np.zeros((len(vectors), k), bool)
        walking = np.arange(len(vectors))
        for _ in range(k):
            own, a, b = vectors[walking], left[walking], right[walking]
            below = np.where(a >= 0, own - self.values[np.maximum(a, 0), columns], FAR)
            above = np.where(b < k, self.values[np.minimum(b, k - 1), columns] - own, FAR)
            down = below <= above
            reached = self.order[np.where(down, a, b), columns]
            left[walking], right[walking] = a - down, b + ~down
            new = np.zeros((len(walking), k), bool)
            np.put_along_axis(new, reached, True, axis=1)
            new &= ~met[walking]
            met[walking] |= new
            for c in np.flatnonzero(new.any(0)):
                rows = walking[new[:, c]]
                full = ((vectors[rows] - self.centroids[c]) ** 2).sum(1)
                better = (full < distance[rows]) | ((full == distance[rows]) & (c < best[rows]))
                best[rows[better]], distance[rows[better]] = c, full[better]
            frontier = (np.where(down, below, above) ** 2).sum(1)
            walking = walking[frontier <= distance[walking]]
            if not len(walking):
                break
        return best, distance


def integer_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows with ``dims`` finite components x, as ``floor(scale * x)``."""
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), doubles(vector_col).alias("vector")).where(F.size("vector") == dims)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    fits = F.forall("vector", lambda x: F.abs(x * scale) < LARGEST)
    return usable.select("id", F.when(fits, whole).otherwise(F.raise_error(F.lit(f"a component times {scale} exceeds {LARGEST}"))).alias("vector"))


def _assigned(vectors: DataFrame, centroids: SortedCentroids) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        best, distance = centroids.nearest(matrix(batch.column(1), len(batch)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    return map_batches(vectors, convert, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each cluster's componentwise mean, rounded down; empty ones stay."""
    lists = SortedCentroids(centroids)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = matrix(batch.column(0), len(batch))
        best = lists.nearest(own)[0]
        used = np.unique(best)
        sums = pa.array([own[best == c].sum(0).tolist() for c in used], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(np.bincount(best)[used], pa.int64()), sums], ["cluster", "n", "sums"])

    parts = map_batches(vectors.select("vector"), convert, "cluster int, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension")
              .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and dimension
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``dims`` finite components.

    Components become ``floor(scale * x)`` and all later steps are exact. The vectors whose
    ``sha256('<seed>:<id>')`` is smallest are the first centroids; after ``rounds`` rounds of moving
    them, vectors are assigned once more. Distances are squared Euclidean; an inertia is their sum.

    Other vectors are left out. With fewer than ``k`` vectors each is a centroid; an empty table
    gives an empty result. Repeated rows are vectors of their own. A row without an id is clustered,
    but is a first centroid only where there are too few others. A component beyond ``LARGEST`` is an
    error, as distances would not fit a long.
    """
    spark = vectors.sparkSession
    rows = saved(integer_vectors(vectors, dims, scale, id_col, vector_col), "integer-vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long, "
                                         "cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    assigned = saved(_assigned(rows, SortedCentroids(centroids)), "assigned-vectors")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most one row per centroid.
    return assigned.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors of ``embeddings`` in 16 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
