"""Clustering of embeddings around centroids, each vector finding its own by Orchard's search.

Every centroid keeps a list of all centroids, nearest first. A vector walks down the list of the
nearest centroid it knows and jumps to another one's list as soon as that one is nearer. It stops
where the list goes strictly beyond twice its distance: by the triangle inequality, nothing
further down can be as near. Components are whole numbers, so that sums, ties and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.integer_vectors import integer_vector
from jobsift.sources.tables import materialize


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid of every row of `x`; ties go to the smaller number."""
    gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    best, place = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    distance = ((x - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(x), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(x))
    while len(walking):
        candidate = neighbours[best[walking], place[walking]]
        near = gaps[best[walking], candidate] <= 4 * distance[walking]
        walking, candidate = walking[near], candidate[near]
        place[walking] += 1
        new = ~visited[walking, candidate]
        rows, candidate = walking[new], candidate[new]
        visited[rows, candidate] = True
        found = ((x[rows] - centroids[candidate]) ** 2).sum(1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (candidate < best[rows]))
        jump = rows[nearer]
        best[jump], distance[jump], place[jump] = candidate[nearer], found[nearer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return pa.compute.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False).reshape(-1, length)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each becomes the mean of its vectors, rounded down; one without vectors stays.

    Every task adds up its own vectors, so what is shuffled and collected depends on the number of centroids alone.
    """
    k, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, length + 1), np.int64)  # the last column counts
        for batch in batches:
            x = _matrix(batch, length)
            cluster, _ = nearest_centroid(x, centroids)
            for c in np.unique(cluster):
                mine = x[cluster == c]
                totals[c, :-1] += mine.sum(0)
                totals[c, -1] += len(mine)
        yield pa.record_batch({"cluster": pa.array(range(k), pa.int32()), "totals": pa.array(list(totals), pa.list_(pa.int64()))})

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, totals array<long>")
    sums = parts.select("cluster", F.posexplode("totals").alias("place", "total")).groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    totals = np.zeros((k, length + 1), np.int64)
    for row in sums.collect():
        totals[row.cluster, row.place] = row.total
    filled = totals[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = totals[filled, :-1] // totals[filled, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 of every vector in `vectors` (vec_id, embedding).

    The first centroids are the k vectors with the smallest sha256 of `<seed>:<vec_id>`. Rows without
    vec_id, or with a vector that is null, of another length, not finite or out of range (see
    `integer_vector`), take no part. Rows that repeat each count and each get a result. With fewer than k
    vectors there are fewer centroids; an empty table gives an empty result. Inertia is the sum of the
    distances; centroid_sha256 stands for the centroid's components, written in decimal and joined by commas.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), integer_vector(scale).alias("vector"))
    rows = materialize(spark, rows.where((F.size("vector") == length) & F.col("vec_id").isNotNull()), "vectors")
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, length)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroid(_matrix(batch, length), centroids)
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance, pa.int64())})

    assigned = materialize(spark, rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
