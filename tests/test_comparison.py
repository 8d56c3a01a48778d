"""Significance of the difference between two models' ranking."""

import math

import numpy as np
import pytest

from sessioncast.operators.comparison import model_significance
from sessioncast.plans import scores
from tests.helpers import duck

SCHEMA = "model_name string, session_id string, score double, converted int"


def _placements(own, other, sign):
    return np.array([np.mean(sign * own_score > sign * other) + np.mean(own_score == other) / 2 for own_score in own])


def _direct(a, b, y):
    """Every positive compared with every negative."""
    ones = [_placements(s[y == 1], s[y == 0], 1) for s in (a, b)]
    zeros = [_placements(s[y == 0], s[y == 1], -1) for s in (a, b)]
    variances = [np.var(p - q, ddof=1) / len(p) for p, q in (ones, zeros)]
    difference, deviation = ones[0].mean() - ones[1].mean(), math.sqrt(sum(variances))
    return [ones[0].mean(), ones[1].mean(), difference, deviation, math.erfc(abs(difference / deviation) / math.sqrt(2))]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_significance_matches_direct_comparison(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    log = duck(folder, "SELECT DISTINCT * FROM score_log WHERE split = 'test' AND score IS NOT NULL")
    models = sorted(log.model_name.unique())
    got = {(r["model_a"], r["model_b"]): r for r in scores.model_significance(spark, folder).collect()}
    assert set(got) == {(a, b) for a in models for b in models if a < b}
    for (a, b), row in got.items():
        both = log[log.model_name == a].merge(log[log.model_name == b], on=["session_id", "converted"])
        wanted = _direct(both.score_x.to_numpy(), both.score_y.to_numpy(), both.converted.to_numpy())
        assert row["sessions"] == len(both)
        assert np.allclose(row[3:8], wanted, rtol=1e-9, atol=1e-12)
        assert row["better"] == (None if wanted[4] >= 0.05 else a if wanted[2] > 0 else b)


def test_equal_rankings_and_too_few_sessions(spark):
    outcomes = [1, 1, 0, 0, 0]
    rows = [(m, str(i), s, y) for m, k in (("a", 0.1), ("b", 0.01)) for i, (s, y) in enumerate(zip([5 * k, k, 2 * k, k, k], outcomes))]
    rows += [("c", "0", 0.5, 1), ("c", "3", 0.5, 0), ("d", "9", 0.5, 0)]
    got = {r[:2]: r[2:] for r in model_significance(spark.createDataFrame(rows, SCHEMA)).collect()}
    nothing = (None,) * 6
    assert got == {("a", "b"): (5, *[pytest.approx(2 / 3)] * 2, 0.0, 0.0, None, None), ("a", "c"): (2, *nothing), ("b", "c"): (2, *nothing)}
    assert model_significance(spark.createDataFrame([], SCHEMA)).isEmpty()
