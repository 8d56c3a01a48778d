"""Clusters of embedding vectors around centroids, in exact integers.

The centroids move in rounds, each a pass over all vectors.  The distances of
every vector to a few fixed pivots, the first starting centroids, are computed
once and stored beside it.  By the triangle inequality, a centroid is at least as far
from a vector as their distances to any pivot differ.  Each round orders the centroids
of a vector by this lower bound and computes exact integer distances only
until the bound passes the best one found.  The bound costs speed where it is weak, never results.

What leaves the tasks of a round is one sum per centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import vectors as V
from sessioncast.session import scratch_path
from sessioncast.sources.tables import read_table

SCALE = 1024  # integer steps per unit of a component
SIZE = 64  # components of a vector
CENTROIDS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 16  # at most


def distances_to(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row to each point."""
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in points], axis=1)


def nearest_centroids(rows: np.ndarray, spans: np.ndarray, centroids: np.ndarray, centroid_spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, exact squared distance) of each row; ties go to the smaller number.

    ``spans`` and ``centroid_spans`` are distances to the same pivots.
    """
    least = np.zeros((len(rows), len(centroids)))
    for own, others in zip(spans.T, centroid_spans.T):
        np.maximum(least, np.abs(own[:, None] - others), out=least)
    least -= 1e-12 * (spans.max(initial=0) + centroid_spans.max())  # more than what rounding can add to a bound
    order = np.argsort(least, axis=1, kind="stable")
    nearest = np.full(len(rows), len(centroids))
    best = np.full(len(rows), np.iinfo(np.int64).max)
    left = np.arange(len(rows))
    for place in range(len(centroids)):
        left = left[least[left, order[left, place]] <= np.sqrt(best[left])]
        if not len(left):
            break
        number = order[left, place]
        exact = ((rows[left] - centroids[number]) ** 2).sum(axis=1)
        better = (exact < best[left]) | ((exact == best[left]) & (number < nearest[left]))
        best[left[better]], nearest[left[better]] = exact[better], number[better]
    return nearest, best


def _totals(centroids: np.ndarray, pivots: np.ndarray):
    """Sums over a task's vectors by nearest centroid and dimension."""
    spans = distances_to(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        size, spread, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            rows = V.matrix(batch["steps"])
            nearest, squared = nearest_centroids(rows, V.matrix(batch["spans"]), centroids, spans)
            order = np.argsort(nearest, kind="stable")
            used, first = np.unique(nearest[order], return_index=True)
            if len(used):
                total[used] += np.add.reduceat(rows[order], first)
                spread[used] += np.add.reduceat(squared[order], first)
                size += np.bincount(nearest, minlength=k)
        columns = [np.repeat(np.arange(k, dtype=np.int32), width), np.tile(np.arange(width, dtype=np.int32), k), total.ravel(), np.repeat(size, width), np.repeat(spread, width)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "dimension", "total", "size", "spread"])

    return run


def cluster_totals(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(component sums, sizes, sums of squared distances) of the clusters around ``centroids``."""
    rows = table.select("steps", "spans").mapInArrow(_totals(centroids, pivots), "cluster int, dimension int, total long, size long, spread long")
    found = rows.groupBy("cluster", "dimension").agg(*[F.sum(c).alias(c) for c in ("total", "size", "spread")]).toPandas()
    found = found.sort_values(["cluster", "dimension"])
    total, size, spread = (found[c].to_numpy(np.int64).reshape(centroids.shape) for c in ("total", "size", "spread"))
    return total, size[:, 0], spread[:, 0]


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE, seed: int = SEED) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each vector in ``embedding``.

    Vectors take part if they have ``size`` components, all finite numbers;
    null ones don't.  Repeated rows count as often as they occur.  The
    rows with the smallest ``sha256("seed:vec_id")`` are the starting centroids,
    rows without an id last; equal hashes are ordered by their vectors.  With fewer rows than ``k``
    each starts a cluster; without any the result is empty.  Distances and
    inertia are squared, in steps of 1 / ``SCALE``.  Vectors whose distances don't fit 64 bits raise an error.
    """
    spark = vectors.sparkSession
    steps = vectors.select("vec_id", V.scaled(F.col("embedding"), SCALE).alias("steps")).where(F.size("steps") == size)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = steps.orderBy(key.asc_nulls_last(), "steps").limit(k).collect()
    if not first:
        kinds = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}
        return steps.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])
    centroids = np.array([r.steps for r in first], np.int64)
    pivots = centroids[:PIVOTS]

    @F.arrow_udf("array<double>")
    def spans(rows: pa.Array) -> pa.Array:
        rows = V.matrix(rows)
        V.require_range(rows, 60)
        return V.lists(distances_to(rows, pivots))

    path = scratch_path(spark, "pivot-distances")
    steps.withColumn("spans", spans("steps")).write.parquet(path)
    table = spark.read.parquet(path)
    for _ in range(rounds):
        total, members, _ = cluster_totals(table, centroids, pivots)
        moved = np.where(members[:, None] > 0, total // np.maximum(members, 1)[:, None], centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    spread = cluster_totals(table, centroids, pivots)[2].tolist()

    @F.arrow_udf("cluster int, distance long")
    def assign(rows: pa.Array, spans: pa.Array) -> pa.Array:
        nearest, squared = nearest_centroids(V.matrix(rows), V.matrix(spans), centroids, distances_to(centroids, pivots))
        return pa.StructArray.from_arrays([pa.array(nearest, pa.int32()), pa.array(squared)], ["cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = spark.createDataFrame([(i, spread[i], sum(spread), d) for i, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned = table.select("vec_id", assign("steps", "spans").alias("at")).select("vec_id", "at.*")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding vector, its squared distance and digests of the final centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
