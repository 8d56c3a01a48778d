"""Clusters against a direct version in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from sessioncast.llm.clustering import SIZE, cluster_vectors, nearest_centroids, distances_to, vector_clusters
from sessioncast.sources.tables import read_table


def direct(rows, k=8, rounds=10):
    """Sorted (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), comparing everything with everything."""
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if v and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=key)[:k]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((squared(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        at = [j for _, j in assign()]
        for j in set(at):
            own = [v for (_, v), a in zip(kept, at) if a == j]
            centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    last = assign()
    inertia = {j: sum(d for d, a in last if a == j) for _, j in last}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), sha[j]) for (i, _), (d, j) in zip(kept, last)), key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_odd_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(i % 9, 0.7, SIZE).tolist()) for i in range(180)]
    rows += [rows[4]] * 40 + [(None, rows[5][1]), (None, rows[6][1])]  # repeated rows, rows without an id
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * SIZE), (905, [math.inf] * SIZE)]
    frame = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    assert found(cluster_vectors(frame.repartition(5))) == direct(rows)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5] * SIZE), (2, [0.5] * SIZE), (3, [-1.0] * SIZE)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert found(cluster_vectors(frame)) == direct(rows)
    assert {r.cluster for r in cluster_vectors(frame).where("vec_id < 3").collect()} == {min(direct(rows)[0][1], direct(rows)[1][1])}
    assert cluster_vectors(frame.where("false")).collect() == []


def test_values_too_large(spark):
    frame = spark.createDataFrame([(1, [1e12] * SIZE)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(frame)


def test_bound_skips_no_tie():
    random = np.random.default_rng(2)
    rows, centroids = random.integers(-3, 4, (500, 4)), random.integers(-3, 4, (20, 4))
    pivots = centroids[:3]
    nearest, squared = nearest_centroids(rows, distances_to(rows, pivots), centroids, distances_to(centroids, pivots))
    every = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_vectors(spark, data_dir, folder):
    vectors = read_table(spark, f"{data_dir}/{folder}", "embeddings")
    rows = [(r.vec_id, r.embedding) for r in vectors.select("vec_id", "embedding").collect()]
    assert found(vector_clusters(spark, f"{data_dir}/{folder}")) == direct(rows)
