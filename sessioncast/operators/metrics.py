"""Evaluation metrics for scored sessions, for any grouping.

A scored table has group columns (for example model_name and split), a
``session_id`` key, a 0/1 ``converted`` label and a ``score``.  Ranking
metrics are computed from the precision-recall curve, one point per distinct
score, whose cumulative counts come from the bucketed running sum - no
window ever spans a whole group.

A curve holds all that thresholds, ranking, probability and decision metrics
need.  Functions named ``..._of_points`` take it, so that several reports can share one: store
``curve_points`` and pass it on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.columns import safe_ratio
from sessioncast.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running_sum
from sessioncast.session import stored

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs (machine epsilon).
EPS = 2.0 ** -52
# The F1 used to choose a threshold adds this to its divisor.
F1_EPSILON = 1e-9
# Tables of per-group values up to this many rows are broadcast when joined.
BROADCAST_GROUP_ROWS = 100_000


def clean_scores(score_log: DataFrame) -> DataFrame:
    """Score-log rows with repeats counted once and null scores dropped.

    Rows equal in (model_name, session_id) are copies of one another, so
    de-duplicating on those two columns keeps one copy.
    """
    return score_log.dropDuplicates(["model_name", "session_id"]).where(F.col("score").isNotNull())


def _join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-group table, broadcasting it only below a checked size."""
    keys = list(keys)
    if not keys:
        raise ValueError("a per-group join needs group columns")
    renamed = small.select(*[F.col(k).alias(f"__j_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    side = F.broadcast(renamed) if small.count() <= BROADCAST_GROUP_ROWS else renamed
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__j_{k}"))
    return big.join(side, cond, how).drop(*[f"__j_{k}" for k in keys])


def score_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., score, pos, neg): label counts per distinct score."""
    return scored.groupBy(*group_cols, "score").agg(
        F.sum(F.col("converted").cast("long")).alias("pos"),
        F.sum((1 - F.col("converted")).cast("long")).alias("neg"),
    )


def curve_points(
    scored: DataFrame, group_cols: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per distinct score t: pos, neg, tp and fp (counts with score >= t), and group totals P, N."""
    group_cols = list(group_cols)
    pts = stored(score_points(scored, group_cols), "score-counts")
    cum = running_sum(
        pts, [("score", False)], {"tp": F.col("pos"), "fp": F.col("neg")}, group_cols, rows_per_bucket, written=True
    )
    totals = pts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _join_small(cum, totals, group_cols)


def pr_curve(scored: DataFrame, group_cols: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One point per (group, distinct score) plus an end point (precision 1, recall 0)."""
    group_cols = list(group_cols)
    pts = curve_points(scored, group_cols, rows_per_bucket)
    body = pts.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )
    ends = scored.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return body.unionByName(ends)


def ranking_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., sessions, base_rate, roc_auc, pr_auc) from curve points."""
    both = (F.col("P") > 0) & (F.col("N") > 0)
    agg = points.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
    )
    return agg.select(
        *group_cols,
        (F.col("P") + F.col("N")).cast("long").alias("sessions"),
        (F.col("P") / (F.col("P") + F.col("N"))).alias("base_rate"),
        F.when(both, F.col("_auc") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("_ap") / F.col("P")).alias("pr_auc"),
    )


def ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    return ranking_from_points(curve_points(scored, group_cols, rows_per_bucket), group_cols)


def _clipped_likelihood() -> Column:
    p = F.when(F.col("converted") == 1, F.col("score")).otherwise(1 - F.col("score"))
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def probability_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., brier, log_loss)."""
    return scored.groupBy(*group_cols).agg(
        F.avg(F.pow(F.col("score") - F.col("converted"), 2)).alias("brier"),
        (-F.avg(F.log(_clipped_likelihood()))).alias("log_loss"),
    )


def best_f1_threshold(
    scored: DataFrame, group_cols: Sequence[str] = ("model_name",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per group: the distinct score maximising 2pr / (p + r + 1e-9); the lowest on ties.

    A group without conversions has no F1, and so a null threshold.
    """
    return best_f1_of_points(curve_points(scored, group_cols, rows_per_bucket), group_cols)


def best_f1_of_points(pts: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """The same from the curve of each group."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    f1 = 2 * precision * recall / (precision + recall + F.lit(F1_EPSILON))
    scored_pts = pts.select(*group_cols, "score", f1.alias("f1"))
    best = F.when(F.col("f1").isNotNull(), F.struct(F.col("f1"), -F.col("score")))
    return scored_pts.groupBy(*group_cols).agg(
        F.max_by("score", best).alias("threshold"),
        F.max("f1").alias("best_f1"),
    )


def with_threshold(scored: DataFrame, thresholds: DataFrame, key: Sequence[str] = ("model_name",)) -> DataFrame:
    """Attach each group's threshold and the 0/1 decision ``score >= threshold``.

    Without a threshold nothing is flagged.
    """
    joined = _join_small(scored, thresholds.select(*key, "threshold"), key, "left")
    flagged = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    return joined.withColumn("predicted", flagged.cast("int"))


def confusion_counts(decided: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., tp, fp, fn, tn, n) from rows with ``predicted`` and ``converted``."""
    y, p = F.col("converted"), F.col("predicted")
    return decided.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def decision_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 (0 for a zero divisor), accuracy and flagged share."""
    tp, fp, fn, tn, n = (F.col(c) for c in ["tp", "fp", "fn", "tn", "n"])
    return counts.select(
        *group_cols,
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, n).alias("accuracy"),
        safe_ratio(tp + fp, n).alias("predicted_positive_rate"),
    )


def confusion_matrix(decided: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Four rows per group (actual x predicted), empty cells included as 0."""
    return confusion_cells(confusion_counts(decided, group_cols), group_cols)


def confusion_cells(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The same from the counts of each group."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("sessions"))
            for a, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(*group_cols, F.inline(cells)).select(
        *group_cols, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("sessions").cast("long")
    )


def evaluation_report(
    scored: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = ("model_name", "split"),
    key: Sequence[str] = ("model_name",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per group: threshold, ranking, probability and decision metrics."""
    return report_of_points(curve_points(scored, group_cols, rows_per_bucket), thresholds, group_cols, key)


def counts_of_points(
    points: DataFrame, thresholds: DataFrame, group_cols: Sequence[str], key: Sequence[str] = ("model_name",)
) -> DataFrame:
    """(group..., threshold, tp, fp, fn, tn, n) of decisions at each group's threshold; without one nothing is flagged."""
    joined = _join_small(points, thresholds.select(*key, "threshold"), key, "left")
    flagged = F.col("score") >= F.col("threshold")
    # The curve's counts at the lowest score that is flagged.
    reached = [F.coalesce(F.max(F.when(flagged, F.col(c))), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp")]
    counts = joined.groupBy(*group_cols).agg(F.first("threshold").alias("threshold"), F.first("P").alias("P"), F.first("N").alias("N"), *reached)
    return counts.select(
        *group_cols, "threshold", "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"), (F.col("P") + F.col("N")).alias("n")
    )


def probability_of_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., brier, log_loss) from the curve: every session with a score errs alike for its label."""
    score, pos, neg = F.col("score"), F.col("pos"), F.col("neg")
    log = lambda p: F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS)))
    n = F.sum(pos + neg)
    return points.groupBy(*group_cols).agg(
        (F.sum(pos * F.pow(score - 1, 2) + neg * F.pow(score, 2)) / n).alias("brier"),
        (-F.sum(pos * log(score) + neg * log(1 - score)) / n).alias("log_loss"),
    )


def report_of_points(
    points: DataFrame, thresholds: DataFrame, group_cols: Sequence[str], key: Sequence[str] = ("model_name",)
) -> DataFrame:
    """The evaluation report from the curve of each group."""
    group_cols = list(group_cols)
    counts = counts_of_points(points, thresholds, group_cols, key)
    decisions = decision_metrics(counts, group_cols)
    out = counts.select(*group_cols, "threshold")
    for part in (ranking_from_points(points, group_cols), probability_of_points(points, group_cols), decisions):
        out = out.join(part, group_cols)
    return out.select(
        *group_cols,
        "threshold",
        "roc_auc",
        "pr_auc",
        "brier",
        "log_loss",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "predicted_positive_rate",
    )


LEADERBOARD_METRICS = [
    "roc_auc",
    "pr_auc",
    "brier",
    "log_loss",
    "precision",
    "recall",
    "f1",
    "accuracy",
    "predicted_positive_rate",
]


def leaderboard(report: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per model: threshold, valid_best_f1, valid_* and test_* metrics, and rank.

    Rank follows validation average precision (descending), ties by model name.
    """
    from pyspark.sql import Window

    wide = report.groupBy("model_name").agg(
        *[
            F.first(F.when(F.col("split") == s, F.col(m)), ignorenulls=True).alias(f"{prefix}_{m}")
            for s, prefix in [("validation", "valid"), ("test", "test")]
            for m in LEADERBOARD_METRICS
        ]
    )
    joined = wide.join(thresholds.select("model_name", "threshold", F.col("best_f1").alias("valid_best_f1")), "model_name", "left")
    # one row per model: the window spans the (small) list of models
    rank = F.row_number().over(Window.orderBy(F.col("valid_pr_auc").desc_nulls_last(), F.col("model_name")))
    return joined.select(
        F.col("model_name").alias("model"),
        "threshold",
        "valid_best_f1",
        *[f"valid_{m}" for m in LEADERBOARD_METRICS],
        *[f"test_{m}" for m in LEADERBOARD_METRICS],
        rank.cast("int").alias("rank"),
    )
