"""Clusters of vectors around centroids, with distances looked up instead of computed.

Components are whole numbers, and few different ones occur.  In each round a task so tabulates, for every dimension,
occurring value and centroid, their squared difference; the distances of a vector are sums of the table's rows.
Rounds exchange only the centroids and, for each task and cluster, one row of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import stored
from lapwise.llm.vectors import unpacked, whole_vectors

SUMS = "cluster int, n long, sums array<long>"


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest centroid, the smaller one on ties, and the squared distance."""
    values, place = np.unique(rows, return_inverse=True)
    place = place.reshape(rows.shape)
    most = max(int(np.abs(values).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.int32 if rows.shape[1] * (2 * most) ** 2 < 1 << 31 else np.int64
    total = np.zeros((len(rows), len(centroids)), kind)
    for d in range(rows.shape[1]):
        table = ((values[:, None] - centroids[:, d]) ** 2).astype(kind)
        total += table[place[:, d]]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(rows)), cluster].astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for i in range(0, batch.num_rows, 4096):  # bounds the tables, even if every value is another
            part = batch.slice(i, 4096)
            yield part, unpacked(part.column(part.num_columns - 1), dims).astype(np.int64)


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        count, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, rows in _chunks(batches, dims):
            cluster, _ = nearest(rows, centroids)
            count += np.bincount(cluster, minlength=k)
            for d in range(dims):
                sums[:, d] += np.bincount(cluster, rows[:, d], k).astype(np.int64)  # exact: far below 2**53
        there = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(count[there]), pa.array(list(sums[there]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _chunks(batches, centroids.shape[1]):
            cluster, distance = nearest(rows, centroids)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, *, column: str = "embedding", dims: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256) -> DataFrame:
    """The cluster of every vector in ``vectors`` (vec_id, ``column``, ...) with exactly ``dims`` usable components.

    Component x counts as floor(``scale`` * x).  The first centroids are the ``clusters`` vectors with the smallest sha256
    of ``seed:vec_id``, all if there are fewer.  Each round gives every vector to its nearest centroid (the smaller number
    on ties) and moves each centroid that has vectors to the floor of their mean; at the end all are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the cluster and over
    all) and centroid_sha256, of the final centroid's components joined by commas.  Null vectors and those with a null, a
    component that is not finite or beyond half a million, or another length are left out.  Repeated rows count each;
    other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, column, ["vec_id"], dims, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(clusters).toArrow()  # ``clusters`` rows at most
    centroids = np.frombuffer(b"".join(first["vector"].to_pylist()), "<i4").reshape(-1, dims).astype(np.int64)
    if not len(centroids):
        return rows.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    for _ in range(rounds):
        found = rows.mapInArrow(_sums(centroids), SUMS).groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("sums")[d]) for d in range(dims)))
        centroids = centroids.copy()
        for k, n, *sums in found.collect():  # one row for each cluster
            centroids[k] = [s // n for s in sums]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(rows.mapInArrow(_assigned(centroids), f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    about = spark.createDataFrame([(k, n, sum(inertia.values()), digest[k]) for k, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
