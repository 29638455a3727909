"""Grouping vectors around centroids, with distances to a few fixed pivots to rule most centroids out.

Vectors become integers, so that every distance and every centroid is exact and does not depend
on how Spark deals the rows. The distances of all vectors to the pivots are stored once. By the
triangle inequality, a vector is at least as far from a centroid as their distances to any pivot
differ; in each round only the centroids that this bound leaves are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.scratch import saved

DEFAULT_PIVOTS = 8
# More than rounding can change the difference of two distances.
ROUNDING = 1e-4


def integer_vectors(rows: DataFrame, size: int, scale: int, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x), of the usable rows.

    Usable vectors have exactly `size` components, none null, NaN or infinite, and none so large
    that a squared distance could leave the range of a long (about 134 million for 64 components).
    """
    limit = isqrt((1 << 62) // size) // 2
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < limit)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where((F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(usable(x), F.lit(False)))).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The `count` vectors whose ids have the smallest SHA-256 with the seed, or all if there are fewer."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    chosen = vectors.orderBy(F.sha2(name.cast("binary"), 256), "vector").limit(count).collect()
    return np.array([r.vector for r in chosen], dtype=np.int64)


def spread_out(centroids: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` of the given vectors, each as far as possible from those taken before."""
    taken, nearest = [0], _squared(centroids, centroids[0])
    while len(taken) < count and nearest.max() > 0:
        taken.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(centroids, centroids[taken[-1]]))
    return centroids[taken]


def _squared(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    apart = vectors - other
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid (ties: the smaller number), and how many distances it took."""
    centroid_to_pivots = pivot_distances(centroids, pivots)
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - centroid_to_pivots[None, :, p]), out=least)
    guess = least.argmin(axis=1)
    cluster, best, measured = guess.copy(), _squared(vectors, centroids[guess]), len(vectors)
    reach = np.sqrt(best.astype(np.float64)) + ROUNDING
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, k] <= reach) & (guess != k))
        distance = _squared(vectors[rows], centroid)
        better = (distance < best[rows]) | ((distance == best[rows]) & (k < cluster[rows]))
        rows, distance, measured = rows[better], distance[better], measured + len(rows)
        cluster[rows], best[rows], reach[rows] = k, distance, np.sqrt(distance.astype(np.float64)) + ROUNDING
    return cluster, best, measured


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(kind)


def _with_pivots(pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                found = pivot_distances(_matrix(part.column("vector"), part.num_rows, np.int64), pivots)
                yield part.append_column("to_pivots", pa.array(list(found), pa.list_(pa.float64())))

    return run


def _nearest(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def run(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(part.column("vector"), part.num_rows, np.int64)
        return vectors, *nearest_centroids(vectors, _matrix(part.column("to_pivots"), part.num_rows, np.float64), centroids, pivots)[:2]

    return run


def _sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """One row for each cluster that a task has met: how many vectors, and their sum by component."""
    nearest = _nearest(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for part in batches:
            if part.num_rows:
                vectors, cluster, _ = nearest(part)
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, vectors)
        met = np.flatnonzero(counts)
        columns = [pa.array(met, pa.int32()), pa.array(counts[met]), *(pa.array(sums[met, i]) for i in range(sums.shape[1]))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "members", *(f"s{i}" for i in range(sums.shape[1]))])

    return run


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down in every component; one without vectors stays."""
    parts = [f"s{i}" for i in range(centroids.shape[1])]
    schema = ", ".join(["cluster int", "members long", *(f"{p} long" for p in parts)])
    totals = table.mapInArrow(_sums(centroids, pivots), schema).groupBy("cluster").agg(
        F.sum("members").alias("members"), *[F.sum(F.col(p).cast("decimal(38,0)")).alias(p) for p in parts]
    )
    centroids = centroids.copy()
    # One row for each centroid.
    for r in totals.collect():
        centroids[r.cluster] = [int(r[p]) // r.members for p in parts]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, pivots: int = DEFAULT_PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for every row of integer vectors, and the final centroids.

    `distance` is the squared Euclidean one. Repeated rows count as often as they occur. With
    fewer vectors than `clusters`, each starts a cluster of its own.
    """
    vectors = saved(vectors, "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    fixed = spread_out(centroids, pivots)
    table = saved(vectors.mapInArrow(_with_pivots(fixed), "vec_id long, vector array<int>, to_pivots array<double>"), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, centroids, fixed)
    nearest = _nearest(centroids, fixed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                _, cluster, distance = nearest(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    return saved(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def cluster_report(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> DataFrame:
    """`cluster_vectors` with the sum of distances in the cluster and over all, and a digest of the cluster's centroid."""
    assigned, centroids = cluster_vectors(vectors, clusters, rounds, seed)
    # One row for each centroid.
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, n, sum(inertia.values()), digests[k]) for k, n in inertia.items()]
    known = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
