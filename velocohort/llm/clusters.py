"""Centroid clustering of embeddings in exact whole numbers, with few distance computations.

Vectors are scaled and rounded down to integers, so that every distance, mean and sum
is exact and a result never depends on how Spark deals the rows. The nearest centroid
is found by a guided search: each centroid has a list of all others, nearest first. A
vector goes through the list of the best centroid so far, changes to the list of a
closer one as soon as it meets it, and skips those it has measured. It stops once a
listed centroid lies more than twice its own distance away: no later one can be closer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import map_batches, staged

#: Largest scaled component; up to it, squared distances over 4096 dimensions fit 64 bits.
LARGEST = 1 << 24


class Centroids:
    """Integer centroids with each one's list of the others, nearest first."""

    def __init__(self, points: list[list[int]]):
        self.points = np.array(points, np.int64)
        gaps = ((self.points[:, None] - self.points[None]) ** 2).sum(axis=2)
        numbers = np.arange(len(points))
        self.lists = np.array([[c for c in np.lexsort((numbers, gaps[i])) if c != i] for i in numbers], np.int64).reshape(len(points), -1)
        # A distance below this number is less than half of the gap (both squared).
        self.halves = (gaps - 1) // 4

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smallest of equally near ones) and squared distance, for every row of ``x``."""
        best, at = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.points[0]) ** 2).sum(axis=1)
        measured = np.zeros((len(x), len(self.points)), bool)
        measured[:, 0] = True
        going = np.arange(len(x))
        while len(going := going[at[going] < self.lists.shape[1]]):
            other = self.lists[best[going], at[going]]
            near = self.halves[best[going], other] < distance[going]
            going, other = going[near], other[near]
            at[going] += 1
            new = ~measured[going, other]
            rows, other = going[new], other[new]
            measured[rows, other] = True
            found = ((x[rows] - self.points[other]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], at[rows] = other[closer], found[closer], 0
        return best, distance


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    """Scaled components, rounded down, of lists of equal length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(len(column), -1)


def _sums(points: DataFrame, centroids: Centroids, scale: int) -> DataFrame:
    """Number of vectors and componentwise sum of every cluster; each task sends one row for each of its clusters."""

    def add(batches):
        sizes, sums = np.zeros(len(centroids.points), np.int64), np.zeros_like(centroids.points)
        for batch in batches:
            x = _integers(batch["embedding"], scale)
            cluster, _ = centroids.nearest(x)
            np.add.at(sums, cluster, x)
            sizes += np.bincount(cluster, minlength=len(sizes))
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(found, pa.int32()), "size": sizes[found], "sums": pa.array(list(sums[found]), pa.list_(pa.int64()))}
        )

    partial = points.select("embedding").mapInArrow(add, "cluster int, size long, sums array<long>")
    each = partial.select("cluster", "size", F.posexplode("sums").alias("dimension", "sum"))
    return each.groupBy("cluster", "dimension").agg(F.sum("sum").alias("sum"), F.sum("size").alias("size"))


def usable(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and embedding of the vectors that can be clustered: right length, all components known, finite and in range."""
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST / scale))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & good)


def fitted(points: DataFrame, k: int, rounds: int, seed: int, scale: int) -> Centroids | None:
    """Centroids after ``rounds`` of assigning all ``points`` and moving each centroid to its vectors' mean.

    They start as the ``k`` vectors with the smallest hashes of seed and vec_id. A mean
    is rounded down in every component; a centroid without vectors stays. None without points.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(draw, "vec_id", "embedding").limit(k).select("embedding").toArrow()
    if not first.num_rows:
        return None
    centroids = Centroids(_integers(first["embedding"].combine_chunks(), scale).tolist())
    for _ in range(rounds):
        moved = centroids.points.copy()
        for r in _sums(points, centroids, scale).collect():  # One row for each centroid and dimension.
            moved[r.cluster, r.dimension] = r.sum // r.size
        centroids = Centroids(moved.tolist())
    return centroids


def clustered(
    vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64, scale: int = 64
) -> DataFrame:
    """Cluster and exact squared distance of every usable row of ``vectors`` (vec_id, embedding), with cluster figures.

    Rows: vec_id, cluster, distance, cluster_inertia (sum of distances in the cluster),
    inertia (over all), centroid_sha256 (of the final centroid's components). Missing
    vectors, those of another length, and those with a missing, non-finite or huge
    component (2**24 after scaling) are left out. Rows without a vec_id are assigned but
    never start a cluster; rows that repeat a vec_id each count. With fewer vectors than
    ``k`` there are as many centroids as vectors; equal ones leave the higher number empty.
    """
    points = usable(vectors, dimensions, scale)
    centroids = fitted(points, k, rounds, seed, scale)
    spark = vectors.sparkSession
    if centroids is None:
        columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], columns)

    def make():
        def step(batch):
            cluster, distance = centroids.nearest(_integers(batch["embedding"], scale))
            return {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}

        return step

    assigned = staged(map_batches(points, make, "vec_id long, cluster int, distance long", rows=8192), "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    figures = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    table = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
