"""Does one model really rank buyers better than another?

The area under the ROC curve is the mean placement of positives: the share of
negatives that score below one, ties counting one half.  Two models scored the
same sessions, so their areas depend on each other; the variance of the difference
comes from the sessions' differences in placement (DeLong's method).

Placements times twice the size of the other class are whole numbers.  They are
summed exactly, so models that rank alike have a deviation of exactly 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.operators.ordering import running_sum
from sessioncast.session import materialize

PAIR = ["model_a", "model_b"]
SIGNIFICANCE = 0.05
_TEST = "auc_a double, auc_b double, difference double, std_error double, p_value double"


def shared_scores(scores: DataFrame) -> DataFrame:
    """How often each pair of models gave a pair of scores: model_a, model_b, converted, score_a, score_b, n.

    ``scores`` has one row per model and session, with a score.
    """
    a, b = ([F.col(c).alias(f"{c}_{side}") for c in ("model_name", "score")] for side in "ab")
    both = scores.select("session_id", "converted", *a).join(scores.select("session_id", "converted", *b), ["session_id", "converted"])
    return (
        both.where("model_name_a < model_name_b")
        .groupBy(F.col("model_name_a").alias("model_a"), F.col("model_name_b").alias("model_b"), "converted", "score_a", "score_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def placements(shared: DataFrame) -> DataFrame:
    """Placements of positives and negatives with each score: model_a, model_b, side, score, of_positive, of_negative.

    They are multiplied by twice the number of negatives and of positives.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab"])
    counts = shared.select(*PAIR, "converted", "n", F.inline(sides)).groupBy(*PAIR, "side", "score").agg(
        F.sum(F.col("n") * F.col("converted")).alias("positives"),
        F.sum(F.col("n") * (1 - F.col("converted"))).alias("negatives"),
    )
    sums = {"below": F.col("negatives"), "up_to": F.col("positives")}
    ranked = running_sum(counts, [("score", True)], sums, [*PAIR, "side"])
    sizes = shared.groupBy(*PAIR).agg(F.sum(F.col("n") * F.col("converted")).alias("all_positives"))
    return ranked.join(sizes, PAIR).select(
        *PAIR,
        "side",
        "score",
        (2 * F.col("below") - F.col("negatives")).alias("of_positive"),
        (2 * (F.col("all_positives") - F.col("up_to")) + F.col("positives")).alias("of_negative"),
    )


def _significance(positives, negatives, area_a, area_b, squares_1, squares_0, sum_0):
    """Areas, their difference, its deviation and p-value from exact sums over positives (1) and negatives (0)."""
    if min(positives, negatives) < 2:
        return None
    area_a, area_b, squares_1, squares_0, sum_0 = map(int, (area_a, area_b, squares_1, squares_0, sum_0))
    pairs = 2 * positives * negatives
    variance_1 = (positives * squares_1 - (area_a - area_b) ** 2) / (positives * (positives - 1) * (2 * negatives) ** 2)
    variance_0 = (negatives * squares_0 - sum_0**2) / (negatives * (negatives - 1) * (2 * positives) ** 2)
    difference = (area_a - area_b) / pairs
    deviation = math.sqrt(variance_1 / positives + variance_0 / negatives)
    p_value = math.erfc(abs(difference / deviation) / math.sqrt(2)) if deviation else None
    return area_a / pairs, area_b / pairs, difference, deviation, p_value


def model_significance(scores: DataFrame) -> DataFrame:
    """Whether the areas under the ROC curve of two models differ by more than luck, per pair with shared sessions.

    Every column after ``sessions`` is null for pairs with fewer than two positives or negatives.
    """
    shared = materialize(shared_scores(scores))
    placed = materialize(placements(shared))
    for side in "ab":
        own = placed.where(F.col("side") == side)
        shared = shared.join(own.select(*PAIR, F.col("score").alias(f"score_{side}"), F.struct("of_positive", "of_negative").alias(side)), [*PAIR, f"score_{side}"])

    def total(value: Column, converted: int) -> Column:
        exact = value.cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)")
        return F.sum(F.when(F.col("converted") == converted, exact))

    def square(value: Column) -> Column:
        return value.cast("decimal(38,0)") * value.cast("decimal(38,0)")

    of_positive, of_negative = (F.col(f"a.{name}") - F.col(f"b.{name}") for name in ("of_positive", "of_negative"))
    sums = shared.groupBy(*PAIR).agg(
        F.sum("n").alias("sessions"),
        F.sum(F.col("n") * F.col("converted")).alias("positives"),
        F.sum(F.col("n") * (1 - F.col("converted"))).alias("negatives"),
        total(F.col("a.of_positive"), 1).alias("area_a"),
        total(F.col("b.of_positive"), 1).alias("area_b"),
        total(square(of_positive), 1).alias("squares_1"),
        total(square(of_negative), 0).alias("squares_0"),
        total(of_negative, 0).alias("sum_0"),
    )
    test = F.udf(_significance, _TEST)(*sums.columns[3:])  # one row per pair of models
    tested = sums.select(*PAIR, "sessions", test.alias("test")).select(*PAIR, "sessions", "test.*")
    higher = F.when(F.col("difference") > 0, F.col("model_a")).otherwise(F.col("model_b"))
    return tested.withColumn("better", F.when(F.col("p_value") < SIGNIFICANCE, higher))
