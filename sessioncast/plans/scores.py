"""Evaluation jobs over the score log: curves, metrics, thresholds,
leaderboard and diagnostics, each per (model_name, split)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.columns import safe_ratio
from sessioncast.functions.grids import SWEEP_START, SWEEP_STEPS, SWEEP_STOP, quantile_probs
from sessioncast.operators import comparison
from sessioncast.operators import diagnostics as dg
from sessioncast.operators import metrics as mx
from sessioncast.plans.features import SESSION_FEATURES_CTE, session_features_frame
from sessioncast.session import materialize, stored, use_utc
from sessioncast.sources.tables import read_score_log

GROUP = ["model_name", "split"]

# ---------------------------------------------------------------- reference SQL

_Q10 = "[" + ", ".join(f"CAST({p!r} AS DOUBLE)" for p in quantile_probs(10)) + "]"
_T = (
    f"(CAST(i AS DOUBLE) * ((CAST({SWEEP_STOP!r} AS DOUBLE) - CAST({SWEEP_START!r} AS DOUBLE)) / {SWEEP_STEPS})"
    f" + CAST({SWEEP_START!r} AS DOUBLE))"
)

SCORES_CTE = f"""
WITH sc AS (
  SELECT model_name, session_id, split, score, converted
  FROM (SELECT DISTINCT * FROM score_log) WHERE score IS NOT NULL
), pts AS (
  SELECT model_name, split, score, CAST(sum(converted) AS BIGINT) AS pos,
         CAST(count(*) - sum(converted) AS BIGINT) AS neg
  FROM sc GROUP BY model_name, split, score
), curve AS (
  SELECT *, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
         CAST(sum(pos) OVER g AS BIGINT) AS P, CAST(sum(neg) OVER g AS BIGINT) AS N
  FROM pts
  WINDOW w AS (PARTITION BY model_name, split ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_name, split)
), ranking AS (
  SELECT model_name, split, CAST(any_value(P) + any_value(N) AS BIGINT) AS sessions,
         any_value(P) / CAST(any_value(P) + any_value(N) AS DOUBLE) AS base_rate,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(neg * (tp - pos / CAST(2 AS DOUBLE))) / (CAST(any_value(P) AS DOUBLE) * any_value(N)) END
           AS roc_auc,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(pos * (tp / CAST(tp + fp AS DOUBLE))) / CAST(any_value(P) AS DOUBLE) END AS pr_auc
  FROM curve GROUP BY model_name, split
), prob AS (
  SELECT model_name, split, avg(pow(score - converted, 2)) AS brier,
         -avg(ln(least(greatest(CASE WHEN converted = 1 THEN score ELSE 1 - score END, pow(2, -52)),
                       1 - pow(2, -52)))) AS log_loss
  FROM sc GROUP BY model_name, split
), best AS (
  SELECT model_name, first(score ORDER BY f1 DESC, score ASC) AS threshold, max(f1) AS best_f1
  FROM (
    SELECT model_name, score,
           2 * (tp / CAST(tp + fp AS DOUBLE)) * (tp / CAST(P AS DOUBLE))
             / ((tp / CAST(tp + fp AS DOUBLE)) + (tp / CAST(P AS DOUBLE)) + 1e-9) AS f1
    FROM curve WHERE split = 'validation' AND P > 0
  ) GROUP BY model_name
), decided AS (
  SELECT sc.*, b.threshold, CAST(sc.score >= b.threshold AS INTEGER) AS predicted
  FROM sc JOIN best b USING (model_name)
), conf AS (
  SELECT model_name, split,
         count(*) FILTER (WHERE converted = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE converted = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE converted = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE converted = 0 AND predicted = 0) AS tn,
         count(*) AS n
  FROM decided GROUP BY model_name, split
), report AS (
  SELECT r.model_name, r.split, b.threshold, r.roc_auc, r.pr_auc, p.brier, p.log_loss,
         CASE WHEN c.tp + c.fp = 0 THEN 0.0 ELSE c.tp / CAST(c.tp + c.fp AS DOUBLE) END AS precision,
         CASE WHEN c.tp + c.fn = 0 THEN 0.0 ELSE c.tp / CAST(c.tp + c.fn AS DOUBLE) END AS recall,
         CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0
              ELSE 2 * c.tp / CAST(2 * c.tp + c.fp + c.fn AS DOUBLE) END AS f1,
         (c.tp + c.tn) / CAST(c.n AS DOUBLE) AS accuracy,
         (c.tp + c.fp) / CAST(c.n AS DOUBLE) AS predicted_positive_rate
  FROM ranking r JOIN prob p USING (model_name, split) JOIN conf c USING (model_name, split)
  JOIN best b USING (model_name)
), board AS (
  SELECT b.model_name AS model, b.threshold, b.best_f1 AS valid_best_f1,
         v.roc_auc AS valid_roc_auc, v.pr_auc AS valid_pr_auc, v.brier AS valid_brier,
         v.log_loss AS valid_log_loss, v.precision AS valid_precision, v.recall AS valid_recall,
         v.f1 AS valid_f1, v.accuracy AS valid_accuracy, v.predicted_positive_rate AS valid_predicted_positive_rate,
         t.roc_auc AS test_roc_auc, t.pr_auc AS test_pr_auc, t.brier AS test_brier,
         t.log_loss AS test_log_loss, t.precision AS test_precision, t.recall AS test_recall,
         t.f1 AS test_f1, t.accuracy AS test_accuracy, t.predicted_positive_rate AS test_predicted_positive_rate,
         CAST(row_number() OVER (ORDER BY v.pr_auc DESC NULLS LAST, b.model_name) AS INTEGER) AS rank
  FROM best b
  LEFT JOIN report v ON v.model_name = b.model_name AND v.split = 'validation'
  LEFT JOIN report t ON t.model_name = b.model_name AND t.split = 'test'
), edges AS (
  SELECT model_name, split, list_sort(list_distinct(quantile_cont(score, {_Q10}))) AS e
  FROM sc GROUP BY model_name, split
), calibration AS (
  SELECT sc.model_name, sc.split,
         CAST(greatest(1, len(list_filter(e.e, lambda x: x < sc.score))) AS INTEGER) AS bin,
         avg(sc.score) AS mean_score, avg(sc.converted) AS observed_rate, count(*) AS sessions
  FROM sc JOIN edges e USING (model_name, split)
  WHERE len(e.e) >= 2
  GROUP BY ALL
), positioned AS (
  SELECT sc.*,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, session_id) - 1 AS i,
         count(*) OVER (PARTITION BY model_name, split) AS n,
         avg(converted) OVER (PARTITION BY model_name, split) AS base,
         sum(converted) OVER (PARTITION BY model_name, split) AS conv
  FROM sc
), deciles AS (
  SELECT *, CAST(greatest(1, len(list_filter({_Q10}, lambda p: p * CAST(n - 1 AS DOUBLE) < i))) AS INTEGER)
    AS decile
  FROM positioned WHERE n > 1
), lift AS (
  SELECT model_name, split, decile, count(*) AS sessions, CAST(sum(converted) AS BIGINT) AS conversions,
         avg(score) AS mean_score, sum(converted) / CAST(count(*) AS DOUBLE) AS conversion_rate,
         (sum(converted) / CAST(count(*) AS DOUBLE)) / any_value(base) AS lift,
         sum(sum(converted)) OVER (PARTITION BY model_name, split ORDER BY decile)
           / CAST(any_value(conv) AS DOUBLE) AS cumulative_conversion_capture
  FROM deciles GROUP BY model_name, split, decile
), grid AS (
  SELECT g.model_name, g.split, CAST(r.range AS INTEGER) AS i, {_T.replace('i AS', 'r.range AS')} AS threshold
  FROM (SELECT DISTINCT model_name, split FROM sc) g CROSS JOIN range(0, {SWEEP_STEPS + 1}) r
), sweep_counts AS (
  SELECT g.model_name, g.split, g.i, g.threshold,
         count(sc.session_id) FILTER (WHERE sc.converted = 1) AS tp,
         count(sc.session_id) FILTER (WHERE sc.converted = 0) AS fp
  FROM grid g LEFT JOIN sc ON sc.model_name = g.model_name AND sc.split = g.split AND sc.score >= g.threshold
  GROUP BY ALL
), sweep AS (
  SELECT s.model_name, s.split, s.i, s.threshold,
         CASE WHEN s.tp + s.fp = 0 THEN 0.0 ELSE s.tp / CAST(s.tp + s.fp AS DOUBLE) END AS precision,
         CASE WHEN t.P = 0 THEN 0.0 ELSE s.tp / CAST(t.P AS DOUBLE) END AS recall,
         CASE WHEN s.tp + s.fp + t.P = 0 THEN 0.0 ELSE 2 * s.tp / CAST(s.tp + s.fp + t.P AS DOUBLE) END AS f1,
         (s.tp + s.fp) / CAST(t.n AS DOUBLE) AS predicted_positive_rate
  FROM sweep_counts s JOIN (
    SELECT model_name, split, sum(converted) AS P, count(*) AS n FROM sc GROUP BY model_name, split
  ) t USING (model_name, split)
), confusion AS (
  SELECT model_name, split, CAST(a.actual AS INTEGER) AS actual, CAST(a.predicted AS INTEGER) AS predicted,
         CAST(CASE WHEN a.actual = 1 AND a.predicted = 1 THEN tp WHEN a.actual = 0 AND a.predicted = 1 THEN fp
                   WHEN a.actual = 1 AND a.predicted = 0 THEN fn ELSE tn END AS BIGINT) AS sessions
  FROM conf CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) a(actual, predicted)
)
"""

PR_CURVE_SQL = SCORES_CTE + """
SELECT model_name, split, score AS threshold, tp, fp, tp / CAST(tp + fp AS DOUBLE) AS precision,
       CASE WHEN P > 0 THEN tp / CAST(P AS DOUBLE) END AS recall
FROM curve
UNION ALL
SELECT DISTINCT model_name, split, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0, 0.0 FROM sc
"""
BEST_F1_THRESHOLD_SQL = SCORES_CTE + "SELECT model_name, threshold, best_f1 FROM best"
RANKING_METRICS_SQL = SCORES_CTE + "SELECT model_name, split, sessions, base_rate, roc_auc, pr_auc FROM ranking"
PROBABILITY_METRICS_SQL = SCORES_CTE + "SELECT model_name, split, brier, log_loss FROM prob"
EVALUATION_REPORT_SQL = SCORES_CTE + "SELECT * FROM report"
THRESHOLD_DECISIONS_SQL = SCORES_CTE + """
SELECT model_name, session_id, split, score, threshold, predicted, converted FROM decided
"""
CONFUSION_MATRIX_SQL = SCORES_CTE + "SELECT * FROM confusion"
LEADERBOARD_SQL = SCORES_CTE + "SELECT * FROM board"
WINNER_SCORES_SQL = SCORES_CTE + """
SELECT d.model_name, d.session_id, d.score, d.converted, d.threshold
FROM decided d JOIN board b ON b.model = d.model_name AND b.rank = 1
WHERE d.split = 'test'
"""
VALIDATION_VS_TEST_SQL = SCORES_CTE + """
SELECT v.model_name, m.metric,
       CASE m.metric WHEN 'pr_auc' THEN v.pr_auc ELSE v.roc_auc END AS valid,
       CASE m.metric WHEN 'pr_auc' THEN t.pr_auc ELSE t.roc_auc END AS test
FROM ranking v JOIN ranking t ON t.model_name = v.model_name AND t.split = 'test'
CROSS JOIN (VALUES ('pr_auc'), ('roc_auc')) m(metric)
WHERE v.split = 'validation'
"""
CALIBRATION_TABLE_SQL = SCORES_CTE + "SELECT * FROM calibration"
LIFT_TABLE_SQL = SCORES_CTE + "SELECT * FROM lift"
THRESHOLD_SWEEP_SQL = SCORES_CTE + "SELECT * FROM sweep"
WINNER_DIAGNOSTICS_SQL = SCORES_CTE + """
, winner AS (SELECT model AS model_name, 'test' AS split FROM board WHERE rank = 1)
SELECT 'base' AS source_table, 0 AS item, 'base_rate' AS measure, r.base_rate AS value
FROM ranking r JOIN winner USING (model_name, split)
UNION ALL
SELECT 'calibration', bin, m, v FROM (
  SELECT c.* FROM calibration c JOIN winner USING (model_name, split)
) UNPIVOT (v FOR m IN (mean_score, observed_rate, sessions))
UNION ALL
SELECT 'lift', decile, m, v FROM (
  SELECT l.decile, CAST(l.sessions AS DOUBLE) AS sessions, CAST(l.conversions AS DOUBLE) AS conversions,
         l.mean_score, l.conversion_rate, l.lift, l.cumulative_conversion_capture
  FROM lift l JOIN winner USING (model_name, split)
) UNPIVOT (v FOR m IN (sessions, conversions, mean_score, conversion_rate, lift, cumulative_conversion_capture))
UNION ALL
SELECT 'sweep', i, m, v FROM (
  SELECT s.i, s.threshold, s.precision, s.recall, s.f1, s.predicted_positive_rate
  FROM sweep s JOIN winner USING (model_name, split)
) UNPIVOT (v FOR m IN (threshold, precision, recall, f1, predicted_positive_rate))
UNION ALL
SELECT 'confusion', 2 * actual + predicted, 'sessions', CAST(sessions AS DOUBLE)
FROM confusion JOIN winner USING (model_name, split)
"""
SCORE_MONITOR_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log)
SELECT model_name, CAST(timezone('UTC', scored_at) AS DATE) AS score_date,
       count(score) AS sessions,
       avg(score) AS mean_score,
       avg(converted) FILTER (WHERE score IS NOT NULL) AS observed_rate,
       avg(pow(score - converted, 2)) AS brier,
       count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM d GROUP BY 1, 2
"""
METRICS_BY_SEGMENT_SQL = (
    SESSION_FEATURES_CTE
    + ", "
    + SCORES_CTE.strip()[len("WITH "):]
    + """
, seg AS (
  SELECT sc.model_name, sc.split, sc.session_id, sc.score, sc.converted, d.dimension, d.segment
  FROM sc LEFT JOIN frame f ON f.session_id = sc.session_id
  CROSS JOIN LATERAL (VALUES ('channel', f.channel), ('device_type', f.device_type), ('region', f.region))
    d(dimension, segment)
), seg_pts AS (
  SELECT model_name, split, dimension, segment, score, sum(converted) AS pos, count(*) - sum(converted) AS neg
  FROM seg GROUP BY ALL
), seg_curve AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name, split, dimension, segment ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
  FROM seg_pts
), seg_auc AS (
  SELECT model_name, split, dimension, segment, sum(pos) AS P, sum(neg) AS N,
         sum(neg * (tp - pos / CAST(2 AS DOUBLE))) AS a
  FROM seg_curve GROUP BY ALL
), seg_dec AS (
  SELECT s.model_name, s.split, s.dimension, s.segment, count(*) AS sessions, avg(s.converted) AS base_rate,
         count(*) FILTER (WHERE s.converted = 1 AND s.score >= b.threshold) AS tp,
         count(*) FILTER (WHERE s.converted = 0 AND s.score >= b.threshold) AS fp,
         count(*) FILTER (WHERE s.converted = 1 AND s.score < b.threshold) AS fn
  FROM seg s JOIN best b USING (model_name) GROUP BY ALL
)
SELECT d.model_name, d.split, d.dimension, d.segment, d.sessions, d.base_rate,
       CASE WHEN a.P > 0 AND a.N > 0 THEN a.a / (CAST(a.P AS DOUBLE) * a.N) END AS roc_auc,
       CASE WHEN d.tp + d.fp = 0 THEN 0.0 ELSE d.tp / CAST(d.tp + d.fp AS DOUBLE) END AS precision,
       CASE WHEN d.tp + d.fn = 0 THEN 0.0 ELSE d.tp / CAST(d.tp + d.fn AS DOUBLE) END AS recall
FROM seg_dec d JOIN seg_auc a
  ON a.model_name = d.model_name AND a.split = d.split AND a.dimension = d.dimension
 AND a.segment IS NOT DISTINCT FROM d.segment
"""
)


THRESHOLD_BY_SEGMENT_SQL = (
    SESSION_FEATURES_CTE
    + ", "
    + SCORES_CTE.strip()[len("WITH "):]
    + """
, tseg AS (
  SELECT sc.*, f.channel FROM sc LEFT JOIN frame f ON f.session_id = sc.session_id
), tseg_curve AS (
  SELECT model_name, channel, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS P
  FROM (
    SELECT model_name, channel, score, sum(converted) AS pos, count(*) - sum(converted) AS neg
    FROM tseg WHERE split = 'validation' GROUP BY ALL
  )
  WINDOW w AS (PARTITION BY model_name, channel ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_name, channel)
), tseg_best AS (
  SELECT model_name, channel, first(score ORDER BY f1 DESC, score ASC) AS segment_threshold
  FROM (
    SELECT model_name, channel, score,
           2 * (tp / CAST(tp + fp AS DOUBLE)) * (tp / CAST(P AS DOUBLE))
             / ((tp / CAST(tp + fp AS DOUBLE)) + (tp / CAST(P AS DOUBLE)) + 1e-9) AS f1
    FROM tseg_curve WHERE P > 0
  ) GROUP BY ALL
), tseg_counts AS (
  SELECT s.model_name, s.channel, s.split, count(*) AS sessions,
         any_value(b.threshold) AS global_threshold, any_value(t.segment_threshold) AS segment_threshold,
         count(*) FILTER (WHERE s.converted = 1 AND s.score >= b.threshold) AS g_tp,
         count(*) FILTER (WHERE s.converted = 0 AND s.score >= b.threshold) AS g_fp,
         count(*) FILTER (WHERE s.converted = 1 AND s.score < b.threshold) AS g_fn,
         count(*) FILTER (WHERE s.converted = 1 AND s.score >= t.segment_threshold) AS s_tp,
         count(*) FILTER (WHERE s.converted = 0 AND s.score >= t.segment_threshold) AS s_fp,
         count(*) FILTER (WHERE s.converted = 1 AND s.score < t.segment_threshold) AS s_fn
  FROM tseg s JOIN best b USING (model_name)
  LEFT JOIN tseg_best t ON t.model_name = s.model_name AND t.channel IS NOT DISTINCT FROM s.channel
  GROUP BY s.model_name, s.channel, s.split
)
SELECT model_name, channel, split, sessions, global_threshold, segment_threshold,
       CASE WHEN 2 * g_tp + g_fp + g_fn = 0 THEN 0.0 ELSE 2 * g_tp / CAST(2 * g_tp + g_fp + g_fn AS DOUBLE) END
         AS global_f1,
       CASE WHEN segment_threshold IS NULL THEN NULL
            WHEN 2 * s_tp + s_fp + s_fn = 0 THEN 0.0 ELSE 2 * s_tp / CAST(2 * s_tp + s_fp + s_fn AS DOUBLE) END
         AS segment_f1
FROM tseg_counts
"""
)


# ----------------------------------------------------------------------- jobs

def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned score rows (repeats once, null scores dropped), checkpointed for reuse."""
    use_utc(spark)
    return materialize(mx.clean_scores(read_score_log(spark, folder)))


def _thresholds(sc: DataFrame) -> DataFrame:
    return mx.best_f1_threshold(sc.where(F.col("split") == "validation"), ["model_name"])


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points per model and split, one per distinct score, plus the end point."""
    return mx.pr_curve(scores(spark, folder), GROUP)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's validation threshold maximising F1."""
    return _thresholds(scores(spark, folder))


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ROC-AUC, average precision and base rate per model and split."""
    return mx.ranking_metrics(scores(spark, folder), GROUP)


def probability_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score and log loss per model and split."""
    return mx.probability_metrics(scores(spark, folder), GROUP)


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full metric bundle per model and split at each model's validation threshold."""
    sc = scores(spark, folder)
    return mx.evaluation_report(sc, _thresholds(sc), GROUP)


def threshold_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored session's 0/1 decision at its model's validation threshold."""
    sc = scores(spark, folder)
    decided = mx.with_threshold(sc, _thresholds(sc))
    return decided.select("model_name", "session_id", "split", "score", "threshold", "predicted", "converted")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual-by-predicted counts per model and split, all four cells present."""
    sc = scores(spark, folder)
    return mx.confusion_matrix(mx.with_threshold(sc, _thresholds(sc)), GROUP)


def rank_models(sc: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored curve of each model and split, the validation thresholds and the leaderboard, all from one ordering of the scores."""
    points = stored(mx.curve_points(sc, GROUP), "curve")
    thresholds = mx.best_f1_of_points(points.where(F.col("split") == "validation"), ["model_name"])
    return points, thresholds, mx.leaderboard(mx.report_of_points(points, thresholds, GROUP), thresholds)


def _leaderboard(sc: DataFrame) -> DataFrame:
    return rank_models(sc)[2]


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by validation average precision with validation and test metrics."""
    return _leaderboard(scores(spark, folder))


def _winner(sc: DataFrame) -> tuple[str, float] | None:
    top = _leaderboard(sc).where(F.col("rank") == 1).select("model", "threshold").collect()
    return (top[0]["model"], top[0]["threshold"]) if top else None


class QualityGateError(RuntimeError):
    """Raised when the winning model's test quality falls too far below its validation quality."""


def model_quality_gate(spark: SparkSession, folder: str, tolerance: float = 0.05) -> DataFrame:
    """The winner's drop in PR-AUC from validation to test, and whether it is within ``tolerance``.

    A drop that can't be measured doesn't pass.
    """
    winner = _leaderboard(scores(spark, folder)).where("rank = 1").select("model", "valid_pr_auc", "test_pr_auc")
    drop = F.col("valid_pr_auc") - F.col("test_pr_auc")
    measured = winner.withColumns({"drop": drop, "tolerance": F.lit(float(tolerance))})
    return measured.withColumn("passed", F.coalesce(F.col("drop") <= F.col("tolerance"), F.lit(False)))


def require_quality(gate: DataFrame) -> None:
    """End the run with an error unless the gate's row has passed; no scores at all fail as well."""
    rows = gate.collect()
    if not rows or not rows[0]["passed"]:
        raise QualityGateError(f"the model quality gate did not pass: {rows[0].asDict() if rows else 'no scores'}")


def winner_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores of the top-ranked model, with its threshold."""
    sc = scores(spark, folder)
    win = _winner(sc)
    model, threshold = win if win else (None, None)
    return sc.where((F.col("model_name") == F.lit(model)) & (F.col("split") == "test")).select(
        "model_name", "session_id", "score", "converted", F.lit(threshold).cast("double").alias("threshold")
    )


def validation_vs_test(spark: SparkSession, folder: str) -> DataFrame:
    """PR-AUC and ROC-AUC of each model on validation next to test."""
    r = mx.ranking_metrics(scores(spark, folder), GROUP)
    wide = r.groupBy("model_name").agg(
        *[
            F.first(F.when(F.col("split") == s, F.col(m)), ignorenulls=True).alias(f"{s}_{m}")
            for s in ["validation", "test"]
            for m in ["pr_auc", "roc_auc"]
        ]
    )
    return wide.select(
        "model_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"validation_{m}").alias("valid"),
                        F.col(f"test_{m}").alias("test"),
                    )
                    for m in ["pr_auc", "roc_auc"]
                ]
            )
        ),
    )


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score against observed conversion in ten quantile bins per model and split."""
    return dg.calibration_table(scores(spark, folder), GROUP)


def lift_table(spark: SparkSession, folder: str) -> DataFrame:
    """Decile lift and cumulative conversion capture per model and split."""
    return dg.lift_table(scores(spark, folder), GROUP)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and flagged share at 181 thresholds per model and split."""
    return dg.threshold_sweep(scores(spark, folder), GROUP)


def winner_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split base rate, calibration, lift, sweep and confusion of the top model, long format."""
    sc = scores(spark, folder)
    points, thresholds, board = rank_models(sc)
    winner = board.where(F.col("rank") == 1).first()
    chosen = (F.col("model_name") == F.lit(winner["model"] if winner else None)) & (F.col("split") == "test")
    return dg.diagnostics(points.where(chosen), sc.where(chosen), thresholds)


def metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout metrics of each model by channel, device type and region segment."""
    sc = scores(spark, folder)
    thresholds = _thresholds(sc)
    ctx = session_features_frame(spark, folder, ["channel", "device_type", "region"])
    joined = sc.join(ctx, "session_id", "left")
    dims = ["channel", "device_type", "region"]
    long = joined.select(
        "model_name", "split", "session_id", "score", "converted",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dims])),
    )
    long = materialize(long)
    seg = GROUP + ["dimension", "segment"]
    ranking = mx.ranking_metrics(long, seg)
    decisions = mx.decision_metrics(mx.confusion_counts(mx.with_threshold(long, thresholds), seg), seg)
    cond = F.lit(True)
    d = decisions.select(*[F.col(c).alias(f"_d_{c}") for c in seg], "precision", "recall")
    for c in seg:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    return ranking.join(d, cond).select(*seg, "sessions", "base_rate", "roc_auc", "precision", "recall")


def score_monitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and UTC day: volume, mean score, observed rate, Brier score and null scores."""
    use_utc(spark)
    log = read_score_log(spark, folder).dropDuplicates(["model_name", "session_id"])
    return monitor_daily(log)


def monitor_daily(log: DataFrame) -> DataFrame:
    """Daily monitoring figures of de-duplicated score-log rows."""
    has = F.col("score").isNotNull()
    return log.groupBy("model_name", F.to_date("scored_at").alias("score_date")).agg(
        F.count("score").alias("sessions"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(has, F.col("converted"))).alias("observed_rate"),
        F.avg(F.pow(F.col("score") - F.col("converted"), 2)).alias("brier"),
        F.count_if(~has).alias("null_scores"),
    )


def approx_score_deciles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score deciles per model and split (rank error at most n / accuracy)."""
    sc = scores(spark, folder)
    probs = [k / 10 for k in range(1, 10)]
    agg = sc.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("score", probs, accuracy).alias("edges")
    )
    return agg.select(*GROUP, F.posexplode("edges").alias("pos", "edge"), "n").select(
        *GROUP, (F.col("pos") + 1).cast("int").alias("k"), "n", "edge"
    )


def threshold_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, channel and split: F1 at the model's global validation threshold and at
    the channel's own best-F1 validation threshold, to show whether per-channel
    thresholds would pay off on the test split.  A channel without validation
    conversions has no threshold of its own (null)."""
    sc = scores(spark, folder)
    overall = _thresholds(sc)
    ctx = session_features_frame(spark, folder, ["channel"])
    seg = materialize(sc.join(ctx, "session_id", "left"))
    key = ["model_name", "channel"]
    cells = key + ["split"]
    own = mx.best_f1_threshold(seg.where(F.col("split") == "validation"), key)

    def f1_at(thresholds: DataFrame, on: list[str], prefix: str) -> DataFrame:
        counts = mx.confusion_counts(mx.with_threshold(seg, thresholds, on), cells)
        f1 = safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
        return counts.select(*[F.col(c).alias(f"{prefix}{c}") for c in cells], "n", f1.alias(f"{prefix}f1"))

    glob = f1_at(overall, ["model_name"], "g_")
    mine = f1_at(own, key, "s_").drop("n")
    thr = own.select(*[F.col(c).alias(f"t_{c}") for c in key], F.col("threshold").alias("segment_threshold"))
    g_thr = overall.select(F.col("model_name").alias("o_model_name"), F.col("threshold").alias("global_threshold"))
    def same(a: str, b: str):
        return F.col(a).eqNullSafe(F.col(b))

    joined = (
        glob.join(
            mine, same("g_model_name", "s_model_name") & same("g_channel", "s_channel") & same("g_split", "s_split"),
            "left",
        )
        .join(thr, same("g_model_name", "t_model_name") & same("g_channel", "t_channel"), "left")
        .join(g_thr, F.col("g_model_name") == F.col("o_model_name"))
    )
    return joined.select(
        F.col("g_model_name").alias("model_name"),
        F.col("g_channel").alias("channel"),
        F.col("g_split").alias("split"),
        F.col("n").alias("sessions"),
        "global_threshold",
        "segment_threshold",
        F.col("g_f1").alias("global_f1"),
        F.col("s_f1").alias("segment_f1"),
    )


def model_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one model really ranks test sessions better than another, or was just lucky."""
    return comparison.model_significance(scores(spark, folder).where("split = 'test'"))
