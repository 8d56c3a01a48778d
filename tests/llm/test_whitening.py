"""Whitening against exact fractions and numpy."""

import math
from fractions import Fraction

import numpy as np
import pytest

from sessioncast.llm.whitening import whiten, whitened_vectors
from sessioncast.sources.tables import read_table


def steps(vector):
    return tuple(math.floor(64 * float(x)) + 1_000_000 for x in vector)


def check(result, rows):
    """Compare with a covariance matrix of exact fractions."""
    kept = [(i, steps(v)) for i, v in rows]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for v in fit])
    covariance = np.array([[math.fsum(a * b) / n for b in centred.T] for a in centred.T])
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = sorted(result.collect(), key=lambda r: (r.vec_id, r.component))
    size = min(16, len(sums))
    assert [(r.vec_id, r.component) for r in found] == sorted((i, c + 1) for i, _ in kept for c in range(size))
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in kept}
    assert all(r.n == n and r.deviation == deviation[r.vec_id] for r in found)
    for r in found:
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-6, abs=1e-12)
    varied = int((values[:size] > 1e-9 * values[0]).sum())
    white = np.array([r.whitened for r in found], float).reshape(-1, size)
    assert np.isnan(white[:, varied:]).all()
    first = {x: white[at] for at, (_, x) in enumerate(sorted(kept))}
    distinct = np.array([first[x] for x in fit])[:, :varied]
    assert np.abs(distinct.T @ distinct / n - np.eye(varied)).max() < 1e-8
    assert found[0].identity_error < 1e-8
    # A component is an eigenvector: projecting on it and back by the covariance gives its own scores.
    assert np.allclose(centred @ (centred.T @ distinct / n), distinct * values[:varied], atol=1e-6 * values[0])


def test_repeated_and_missing_rows(spark):
    random = np.random.default_rng(4)
    mixing = random.normal(size=(20, 20))
    rows = [(i, (random.normal(size=20) @ mixing + 30).tolist()) for i in range(150)]
    copies = [(1_000 + i, rows[3][1]) for i in range(60)]
    odd = [(2_000, None), (2_001, [None] * 20), (2_002, [math.nan] * 20), (2_003, [1.0] * 19), (2_004, []), (2_005, [-math.inf] + [0.0] * 19)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + copies + odd], "vec_id long, embedding array<double>, n string")
    check(whiten(frame.repartition(6)), rows + copies)


def test_dimensions_without_variance(spark):
    random = np.random.default_rng(8)
    rows = [(i, [*random.normal(size=2).tolist(), 5.0]) for i in range(40)]
    check(whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), [(i, np.float32(v)) for i, v in rows])


def test_one_vector_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found = whiten(frame).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in found] == [(1, 0, None, None, None)] * 4
    assert whiten(frame.where("false")).collect() == []


def test_large_values_stay_exact(spark):
    rows = [(0, [1e9, 0.25]), (1, [-1e9, 0.5]), (2, [3e9, 0.5])]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    sums = [sum(c) for c in zip(*(steps(v) for _, v in rows))]
    assert found == {i: sum((3 * x - s) ** 2 for x, s in zip(steps(v), sums)) for i, v in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_vectors(spark, data_dir, folder):
    vectors = read_table(spark, f"{data_dir}/{folder}", "embeddings").where("embedding is not null")
    check(whitened_vectors(spark, f"{data_dir}/{folder}"), [(r.vec_id, r.embedding) for r in vectors.collect()])
