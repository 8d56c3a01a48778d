"""A second reading of quarantined landing lines, after the parser has learnt another form.

A load leaves typed events and a quarantine under one folder.  A replay reads the
quarantined lines again, appends the events that are valid now, brings the feature table up to
date and then lists the lines as released.  It can stop at any point: the next run
finds lines that aren't released yet, appends only events that are still missing, and refreshes
their sessions again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators.features import feature_frame
from sessioncast.plans.landing import PARSED_CTE, events_load
from sessioncast.plans.upsert import merge_increment, write_feature_table
from sessioncast.session import materialize, scratch_path, use_utc
from sessioncast.sources import landing
from sessioncast.sources.tables import read_event_feed

_ISO = "regexp_replace(timestamp_utc, '" + landing.DAY_FIRST_PATTERN + r"', '\3-\2-\1 \4:00')"
QUARANTINE_REPLAY_SQL = (
    PARSED_CTE.replace("FROM raw\n", f"FROM (SELECT * REPLACE ({_ISO} AS timestamp_utc), timestamp_utc LIKE '%/%' AS day_first FROM raw)\n")
    .replace("SELECT record_id, source_file, line_no, session_id,\n", "SELECT record_id, source_file, line_no, day_first, session_id,\n")
    + """
SELECT min(record_id) AS record_id, session_id, ts AS timestamp_utc, ei AS event_index, sl AS session_length,
       user_action, category, brand, channel, device_type, region, traffic_source, product_id,
       tss AS time_spent_sec, pr AS price, CAST(ic AS INTEGER) AS is_conversion
FROM parsed WHERE valid
GROUP BY ALL HAVING bool_and(day_first)
"""
)


def waiting_lines(spark: SparkSession, loaded: str) -> DataFrame:
    """Lines still in quarantine: record_id, source_file, line_no, reason."""
    held = spark.read.parquet(f"{loaded}/quarantine")
    released = spark.read.schema("record_id bigint").parquet(f"{loaded}/released")
    return held.join(released, "record_id", "left_anti")


def replay_quarantine(
    feed: DataFrame, loaded: str, features: str, timestamp: Callable[[Column], Column] = landing.parse_timestamp_or_day_first
) -> DataFrame:
    """Read the quarantined lines of ``feed`` again and return the events added to the load under ``loaded``.

    ``features`` is the stored feature table of these events.
    """
    spark = feed.sparkSession
    spark.createDataFrame([], "record_id bigint").write.mode("append").parquet(f"{loaded}/released")
    lines = feed.join(waiting_lines(spark, loaded).select("record_id"), "record_id", "left_semi")
    parsed = materialize(landing.parse_feed(lines, timestamp).where("reason IS NULL"))
    added = materialize(landing.not_among(landing.valid_events(parsed), spark.read.parquet(f"{loaded}/events")))
    added.write.mode("append").parquet(f"{loaded}/events")
    merge_increment(spark, features, spark.read.parquet(f"{loaded}/events"), parsed)
    parsed.select("record_id").write.mode("append").parquet(f"{loaded}/released")
    return added


def quarantine_replay(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the landing feed and build its features, then add the quarantined events whose dates are written day first."""
    use_utc(spark)
    out = (output or scratch_path(spark, "quarantine_replay")).rstrip("/")
    write_feature_table(feature_frame(events_load(spark, folder, out)), f"{out}/features")
    return replay_quarantine(read_event_feed(spark, folder), out, f"{out}/features")
