"""Daily score monitoring maintained from the score-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.session import use_utc
from sessioncast.streaming.common import batch_writer, file_stream, read_latest, run_until_caught_up


def run_score_monitor(
    spark: SparkSession, source_dir: str, schema, output: str, checkpoint: str, max_files: int = 1
) -> None:
    """Keep daily counts and errors per model.

    Replayed log rows are dropped however late they come, so the state has a
    key for each scored session.
    """
    use_utc(spark)
    log = file_stream(spark, source_dir, schema, max_files)
    distinct = log.dropDuplicates(["model_name", "session_id"])
    has = F.col("score").isNotNull()
    daily = distinct.groupBy("model_name", F.to_date("scored_at").alias("score_date")).agg(
        F.count("score").alias("sessions"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(has, F.col("converted"))).alias("observed_rate"),
        F.avg(F.pow(F.col("score") - F.col("converted"), 2)).alias("brier"),
        F.count_if(~has).alias("null_scores"),
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    run_until_caught_up(writer, checkpoint)


def score_monitor(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["model_name", "score_date"])
