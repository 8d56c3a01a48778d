"""Session outcomes and hourly session starts, maintained from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.session import use_utc
from sessioncast.streaming.common import batch_writer, file_stream, read_latest, run_until_caught_up


def run_session_outcomes(
    spark: SparkSession, source_dir: str, schema, output: str, checkpoint: str, max_files: int = 1
) -> None:
    """Keep converted, terminal action and highest index per session.

    max and max_by are unchanged by repeated events, so repeats need no
    de-duplication state; late events simply update their session.
    """
    use_utc(spark)
    events = file_stream(spark, source_dir, schema, max_files)
    outcomes = events.groupBy("session_id").agg(
        F.max(F.when(F.col("is_conversion") == 1, 1).otherwise(0)).cast("int").alias("converted"),
        F.max_by("user_action", "event_index").alias("terminal_action"),
        F.max("event_index").cast("long").alias("final_session_length"),
    )
    writer = outcomes.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    run_until_caught_up(writer, checkpoint)


def session_outcomes(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["session_id"])


def run_session_starts(
    spark: SparkSession, source_dir: str, schema, output: str, checkpoint: str, max_files: int = 1
) -> None:
    """Keep each session's earliest event time, conversion flag and distinct event count.

    All three are unchanged by repeated events and take events in any order,
    however late.
    """
    use_utc(spark)
    events = file_stream(spark, source_dir, schema, max_files)
    sessions = events.groupBy("session_id").agg(
        F.min("timestamp_utc").alias("started_at"),
        F.max(F.when(F.col("is_conversion") == 1, 1).otherwise(0)).cast("int").alias("converted"),
        F.size(F.collect_set("event_index")).cast("long").alias("events"),
    )
    writer = sessions.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    run_until_caught_up(writer, checkpoint)


def hourly_conversions(spark: SparkSession, output: str) -> DataFrame:
    """Per UTC hour of session start: sessions, converted sessions and their distinct events."""
    use_utc(spark)
    sessions = read_latest(spark, output, ["session_id"])
    return sessions.groupBy(F.date_trunc("hour", "started_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("long").alias("converted_sessions"),
        F.sum("events").cast("long").alias("events"),
    )


# DuckDB text of the hourly result over the whole stored table.
HOURLY_CONVERSION_SQL = """
WITH ev AS (SELECT DISTINCT * FROM session_events),
s AS (
  SELECT session_id, min(timestamp_utc) AS started_at,
         max(CASE WHEN is_conversion = 1 THEN 1 ELSE 0 END) AS converted, count(*) AS events
  FROM ev GROUP BY session_id
)
SELECT CAST(date_trunc('hour', timezone('UTC', started_at)) AS TIMESTAMP) AS hour_start,
       count(*) AS sessions, CAST(sum(converted) AS BIGINT) AS converted_sessions,
       CAST(sum(events) AS BIGINT) AS events
FROM s GROUP BY 1
"""
