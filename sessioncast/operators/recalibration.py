"""Correction of purchase probabilities by isotonic regression on observed outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recalibrate(observed: DataFrame, scored: DataFrame, group: str = "model_name") -> DataFrame:
    """Add ``calibrated_score`` to ``scored``, learned from ``observed`` for each ``group``.

    The correction is the non-decreasing function of the score that lies nearest
    to the 0/1 ``converted`` of the observed rows, by squares.  It runs linearly
    between neighbouring observed scores and keeps the end values beyond them.
    A group that was never observed gets null.
    """
    rates = observed.groupBy(group, "score").agg(
        F.avg("converted").alias("rate"), F.count(F.lit(1)).cast("double").alias("sessions")
    )
    learned = {row[0] for row in rates.select(group).distinct().collect()}
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="sessions", predictionCol="_rate")
    parts = [scored.where(~F.col(group).isin(*learned)).withColumn("calibrated_score", F.lit(None).cast("double"))]
    for name in sorted(learned):
        model = regression.fit(rates.where(F.col(group) == name))
        own = model.transform(scored.where(F.col(group) == name))
        rate = F.least(F.greatest("_rate", F.lit(0.0)), F.lit(1.0))
        parts.append(own.withColumn("calibrated_score", rate).drop("_rate"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
