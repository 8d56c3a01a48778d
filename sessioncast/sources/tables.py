"""Table readers with early schema checks.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``.  Each
reader checks that the columns a job needs are present and fails early,
naming every missing one, instead of failing deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The 15 event fields every feature job needs, in their stored order.
EVENT_COLUMNS = [
    "session_id",
    "timestamp_utc",
    "event_index",
    "session_length",
    "user_action",
    "category",
    "brand",
    "channel",
    "device_type",
    "region",
    "traffic_source",
    "product_id",
    "time_spent_sec",
    "price",
    "is_conversion",
]

SCORE_COLUMNS = ["model_name", "session_id", "split", "scored_at", "score", "converted"]
EFFECT_COLUMNS = ["model_name", "feature", "value", "effect_type"]
FEED_COLUMNS = ["record_id", "source_file", "line_no", *EVENT_COLUMNS]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_session_events(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "session_events")
    return require_columns(df, EVENT_COLUMNS, "session_events")


def read_score_log(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(read_table(spark, folder, "score_log"), SCORE_COLUMNS, "score_log")


def read_model_effects(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "model_effects")
    return require_columns(df, EFFECT_COLUMNS, "model_effects")


def read_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(read_table(spark, folder, "event_feed"), FEED_COLUMNS, "event_feed")
