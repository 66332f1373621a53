"""Clusters of vectors around centroids, with most of the distances ruled out beforehand.

The distances of every vector to a few fixed pivots are stored once, beside the
vector. In each round the distances of the centroids to the same pivots bound
all others from below, as |d(x, p) - d(c, p)| <= d(x, c), and only centroids that
may still be the nearest get an exact distance in whole numbers (LAESA). Vectors
never move: a round is one pass over the stored table that returns sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.llm.tables import stored
from sparklots.llm.vectors import as_matrix, is_finite, whole_numbers

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
PIVOTS = 8
#: Bounds are floating-point numbers; a centroid is ruled out only beyond this relative error.
SLACK = 1e-9


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The first vector and then, again and again, the one farthest from those chosen."""
    chosen = [0]
    nearest = ((vectors - vectors[0]).astype(float) ** 2).sum(1)
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]).astype(float) ** 2).sum(1))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.sqrt(np.column_stack([((vectors - pivot) ** 2).sum(1) for pivot in pivots]))


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and their squared distance."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, of_centroids in zip(to_pivots.T, pivot_distances(centroids, pivots).T, strict=True):
        np.maximum(bounds, np.abs(own[:, None] - of_centroids), out=bounds)
    likely = bounds.argmin(1)
    best = ((vectors - centroids[likely]) ** 2).sum(1)
    cluster = likely.copy()
    lengths = (vectors**2).sum(1)
    bounds = bounds**2 * (1 - SLACK) - SLACK * (1 + lengths[:, None])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= best) & (likely != number))
        distance = lengths[rows] - 2 * (vectors[rows] @ centroid) + (centroid**2).sum()
        closer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def distances(vectors: pa.Array) -> pa.Array:
        found = pivot_distances(as_matrix(vectors), pivots)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(pivots), found.ravel())

    return rows.withColumn("_to_pivots", distances("_values"))


def _means(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids' successors: the means of their vectors, rounded down."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            vectors = as_matrix(batch.column("_values"))
            if len(vectors):
                cluster, _ = nearest_centroids(vectors, as_matrix(batch.column("_to_pivots"), float), centroids, pivots)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                totals[found, :width] += np.add.reduceat(vectors[order], first, axis=0)
                totals[found, width] += np.diff(np.append(first, len(order)))
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])], ["cluster", "place", "total"]
        )

    parts = rows.select("_values", "_to_pivots").mapInArrow(sums, "cluster long, place long, total long")
    totals = np.zeros((len(centroids), width + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row["cluster"], row["place"]] = row["total"]
    counts = totals[:, width:]
    return np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2,
) -> DataFrame:
    """The cluster of every vector with ``dimensions`` finite components; others are left out.

    Centroids start as the ``clusters`` vectors whose keys, written after ``seed``
    and a colon, have the smallest SHA-256 digests (equal keys by vector), or fewer if there are no
    more. A centroid without vectors stays where it is. Columns: the key, cluster,
    distance (squared, in units of 1 / ``scale``), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid_sha256.
    """
    rows = table.where(is_finite(F.col(vector)) & (F.size(vector) == dimensions)).select(
        key, whole_numbers(F.col(vector), scale).alias("_values")
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    seeds = rows.orderBy(digest, "_values").limit(clusters).select("_values").collect()
    centroids = np.array([row[0] for row in seeds], np.int64).reshape(len(seeds), dimensions)
    if not seeds:
        return rows.select(
            key, F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")),
            F.lit("").alias("centroid_sha256"),
        )
    pivots = choose_pivots(centroids)
    rows = stored(_with_pivot_distances(rows, pivots), "pivot_table")
    for _ in range(rounds):
        centroids = _means(rows, centroids, pivots)

    @F.arrow_udf("cluster int, distance bigint")
    def assign(vectors: pa.Array, to_pivots: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("cluster", pa.int32()), ("distance", pa.int64())]))
        cluster, distance = nearest_centroids(as_matrix(vectors), as_matrix(to_pivots, float), centroids, pivots)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    assigned = stored(
        rows.withColumn("_found", assign("_values", "_to_pivots")).select(key, "_found.*"), "vector_clusters"
    )
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    inertia = assigned.agg(F.try_sum("distance")).first()[0]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each cluster.
    facts = table.sparkSession.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], inertia, digests[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
