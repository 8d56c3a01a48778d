"""Top-k search against all pairs."""

import math

import numpy as np
import pytest

from sessioncast.llm.top_k import best_matches, segment_statistics, top_products
from sessioncast.sources.tables import read_table


def direct(vectors, queries, k=5):
    steps = lambda v: [math.floor(256 * float(x)) for x in v] if v and all(x is not None and math.isfinite(x) for x in v) else None
    last = lambda i: (i is None, i or 0)
    listed = [(i, steps(v)) for i, v in vectors if steps(v)]
    out = []
    for query, q in {(i, tuple(steps(v))) for i, v in queries if steps(v)}:
        scored = [(-sum(a * b for a, b in zip(q, v)), last(i), i) for i, v in listed if i != query and len(v) == len(q)]
        out += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: s[:2])[:k], 1)]
    return sorted(out, key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("block", [7, 10_000])
def test_odd_rows(spark, block):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(0.3, 0.5, 48).tolist()) for i in range(400)]
    rows += [(1_000 + i, rows[50][1]) for i in range(30)] + [rows[100]] * 9  # copies under other ids and the same id
    rows += [(None, rows[50][1]), (3_000, random.normal(size=5).tolist()), (3_050, random.normal(size=5).tolist())]
    rows += [(4_000, None), (4_050, []), (4_100, [None] * 48), (4_150, [math.nan] * 48), (4_200, [math.inf] * 48)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(6)
    result = top_products(frame, frame.where("vec_id % 50 = 0"), block=block)
    assert found(result) == direct(rows, [r for r in rows if r[0] is not None and r[0] % 50 == 0])


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, -4.0]), (50, [0.5, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert found(top_products(frame, frame)) == direct(rows, rows)
    assert top_products(frame, frame.where("false")).collect() == []
    assert top_products(frame.where("false"), frame).collect() == []


def test_bounds_hold_and_tighten():
    random = np.random.default_rng(1)
    a, b = random.integers(-90, 90, (60, 37)), random.integers(-90, 90, (80, 37))
    before = np.inf
    for segments in (1, 3, 9, 37):
        bound = segment_statistics(a, segments) @ segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-6).all()
        assert bound.mean() < before
        before = bound.mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, data_dir, folder):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, f"{data_dir}/{folder}", "embeddings").collect()]
    assert found(best_matches(spark, f"{data_dir}/{folder}")) == direct(rows, [r for r in rows if r[0] % 50 == 0])
