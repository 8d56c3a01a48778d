"""Approximate quantiles stay within their promised rank error."""

from pyspark.sql import functions as F

from sessioncast.plans import modeling, scores


def _rank_ok(values, edge, target, tol):
    below = sum(1 for v in values if v < edge)
    at_most = sum(1 for v in values if v <= edge)
    return below - tol <= target <= at_most + tol


def test_score_deciles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = scores.approx_score_deciles(spark, folder).collect()
    sc = scores.scores(spark, folder).select("model_name", "split", "score").toPandas()
    assert len(got) == sc.groupby(["model_name", "split"]).ngroups * 9
    for r in got:
        vals = sc[(sc.model_name == r["model_name"]) & (sc.split == r["split"])]["score"].tolist()
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["edge"], r["k"] * r["n"] / 10, 0.001 * r["n"] + 1)


def test_feature_medians_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = modeling.approx_feature_medians(spark, folder).collect()
    train = modeling.split_frame(spark, folder).where(F.col("split") == "train").toPandas()
    for r in got:
        vals = train[r["feature"]].dropna().astype(float).tolist()
        assert r["non_null"] == len(vals)
        assert _rank_ok(vals, r["fill_value"], len(vals) / 2, 0.001 * len(vals) + 1)
