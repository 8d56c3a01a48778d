"""Evaluation metrics on a hand-checked set of eight scored sessions."""

import pytest
from pyspark.sql import functions as F
from sessioncast.operators import metrics as mx

ROWS = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.8), (4, 1, 0.6), (5, 0, 0.5), (6, 0, 0.3), (7, 1, 0.2), (8, 0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(ROWS, "session_id long, converted int, score double")
    return df.select(F.lit("m").alias("model_name"), F.lit("validation").alias("split"), "*")


G = ["model_name", "split"]


def test_ranking_and_probability(scored):
    r = mx.ranking_metrics(scored, G).first()
    assert r["roc_auc"] == pytest.approx(0.71875)
    assert r["pr_auc"] == pytest.approx(0.747024, abs=1e-6)  # MLlib's areaUnderPR would give 0.769345
    p = mx.probability_metrics(scored, G).first()
    assert p["brier"] == pytest.approx(0.23) and p["log_loss"] == pytest.approx(0.651674, abs=1e-6)


def test_threshold_and_confusion(scored):
    best = mx.best_f1_threshold(scored, ["model_name"]).first()
    assert best["threshold"] == 0.6 and best["best_f1"] == pytest.approx(0.7499999995, abs=1e-12)
    cells = {(r["actual"], r["predicted"]): r["sessions"]
             for r in mx.confusion_matrix(mx.with_threshold(scored, mx.best_f1_threshold(scored)), G).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    rep = mx.evaluation_report(scored, mx.best_f1_threshold(scored), G).first()
    assert (rep["precision"], rep["recall"], rep["f1"], rep["accuracy"]) == (0.75, 0.75, 0.75, 0.75)
    assert rep["predicted_positive_rate"] == 0.5


def test_channel_threshold_never_loses_on_validation(spark, data_dir):
    from sessioncast.plans import scores

    rows = scores.threshold_by_segment(spark, f"{data_dir}/sf0.01").where(
        (F.col("split") == "validation") & F.col("segment_threshold").isNotNull()
    ).collect()
    assert rows
    assert all(r["segment_f1"] >= r["global_f1"] - 1e-6 for r in rows)
