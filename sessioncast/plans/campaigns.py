"""What a shop does with the scores: corrected probabilities and a list of visitors to win back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import metrics as mx
from sessioncast.operators.ordering import with_position
from sessioncast.operators.recalibration import recalibrate
from sessioncast.plans.scores import SCORES_CTE, scores, winner_scores
from sessioncast.session import materialize, use_utc
from sessioncast.sources.tables import read_session_events

log = logging.getLogger(__name__)

REMARKETING_LIST_SQL = SCORES_CTE + """
, missed AS (
  SELECT d.session_id, d.score
  FROM decided d JOIN board b ON b.model = d.model_name AND b.rank = 1
  WHERE d.split = 'test' AND d.converted = 0 AND d.predicted = 1
), seen AS (
  SELECT session_id, max(timestamp_utc) AS last_seen_at,
         list(DISTINCT product_id ORDER BY product_id)
           FILTER (WHERE user_action = 'add_to_cart' AND product_id IS NOT NULL) AS products
  FROM session_events GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY m.score DESC, m.session_id) AS rank, m.session_id, m.score, s.last_seen_at,
       coalesce(s.products, []) AS cart_products
FROM missed m LEFT JOIN seen s USING (session_id)
"""


def remarketing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that the winning model expected to convert but that didn't, likeliest first, with their carts."""
    use_utc(spark)
    flagged = winner_scores(spark, folder).where("converted = 0 AND score >= threshold").select("session_id", "score")
    ranked = materialize(with_position(flagged, [("score", False), ("session_id", True)], "rank"))
    events = read_session_events(spark, folder).select("session_id", "timestamp_utc", "user_action", "product_id")
    in_cart = F.when(F.col("user_action") == "add_to_cart", F.col("product_id"))
    seen = events.join(ranked.select("session_id"), "session_id", "left_semi").groupBy("session_id").agg(
        F.max("timestamp_utc").alias("last_seen_at"), F.sort_array(F.collect_set(in_cart)).alias("products")
    )
    products = F.coalesce("products", F.array().cast("array<string>")).alias("cart_products")
    return ranked.join(seen, "session_id", "left").select(
        F.col("rank").cast("long").alias("rank"), "session_id", "score", "last_seen_at", products
    )


def calibration_gain(recalibrated: DataFrame) -> DataFrame:
    """Brier score and log loss of each model before and after recalibration."""
    both = recalibrated.select(
        "model_name",
        "converted",
        F.explode(F.create_map(F.lit("before"), "score", F.lit("after"), "calibrated_score")).alias("stage", "score"),
    )
    return mx.probability_metrics(both.where("score IS NOT NULL"), ["model_name", "stage"])


def score_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores with the correction that each model's validation outcomes suggest.

    The gain in Brier score and log loss is logged for each model.
    """
    logged = scores(spark, folder)
    test = logged.where("split = 'test'").select("model_name", "session_id", "score", "converted")
    out = materialize(recalibrate(logged.where("split = 'validation'"), test))
    for row in calibration_gain(out).orderBy("model_name", F.desc("stage")).collect():
        log.info("%s %s recalibration: Brier score %.5f, log loss %.5f", *row)
    return out.select("model_name", "session_id", "score", "calibrated_score", "converted")
