"""Recalibrated scores and the remarketing list."""

import numpy as np
import pytest

from sessioncast.operators.recalibration import recalibrate
from sessioncast.plans import campaigns
from tests.helpers import assert_frames_match, duck


def _pooled(x, y):
    """Isotonic regression by pooling neighbours, one at a time."""
    blocks = []
    for value in np.unique(x):
        blocks.append([y[x == value].sum(), (x == value).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([[total / n] * width for total, n, width in blocks])


def test_recalibration_matches_pooling_and_interpolation(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(1, 60, 400) / 60
    y = (draw.random(400) < x**2).astype(int)
    observed = [("a", float(s), int(c)) for s, c in zip(x, y)] + [("b", 0.2, 1), ("b", 0.4, 0), ("b", 0.6, 1)]
    grid = np.linspace(0, 1, 101)
    scored = [("a", float(s)) for s in grid] + [("b", 0.5), ("new", 0.5)]
    got = recalibrate(
        spark.createDataFrame(observed, "model_name string, score double, converted int"),
        spark.createDataFrame(scored, "model_name string, score double"),
    ).toPandas()
    own = got[got.model_name == "a"].sort_values("score")
    assert np.allclose(own.calibrated_score, np.interp(grid, np.unique(x), _pooled(x, y)))
    assert (np.diff(own.calibrated_score) >= -1e-12).all()
    assert got[got.model_name == "b"].calibrated_score.item() == pytest.approx(0.75)
    assert np.isnan(got[got.model_name == "new"].calibrated_score.item())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_remarketing_list_matches_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got, wanted = campaigns.remarketing_list(spark, folder).toPandas(), duck(folder, campaigns.REMARKETING_LIST_SQL)
    for frame in (got, wanted):
        frame["cart_products"] = frame["cart_products"].map(lambda products: "|".join(products))
    assert_frames_match(got, wanted, ["rank"])


def test_score_recalibration_covers_the_test_split(spark, data_dir):
    got = campaigns.score_recalibration(spark, f"{data_dir}/sf0.01")
    gain = {(r["model_name"], r["stage"]): r["brier"] for r in campaigns.calibration_gain(got).collect()}
    assert got.where("calibrated_score NOT BETWEEN 0 AND 1").isEmpty()
    assert len(gain) == 6
