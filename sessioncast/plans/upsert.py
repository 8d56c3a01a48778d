"""Keeping the session feature table current as late events arrive.

The table is stored partitioned by a hash bucket of session_id.  A merge
recomputes every session that has an increment row from all its events,
replaces or inserts it, drops sessions that no longer have a prefix, and
rewrites only the buckets it touched (dynamic partition overwrite).  The
result equals building the table from scratch over all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import features as feat
from sessioncast.plans.features import SESSION_FEATURES_SQL
from sessioncast.session import materialize, scratch_path, use_utc
from sessioncast.sources.tables import read_session_events

DEFAULT_BUCKETS = 64
# Rows ingested before this instant form the first build; the rest is the increment.
DEFAULT_CUTOFF = "2024-08-01 00:00:00"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(buckets)).cast("int")


def write_feature_table(frame: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    frame.withColumn("bucket", _bucket(buckets)).write.partitionBy("bucket").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("session_id IS NOT NULL").select(*feat.FEATURE_FRAME_COLUMNS)


def merge_increment(
    spark: SparkSession, path: str, events: DataFrame, increment: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Upsert the sessions touched by ``increment`` (recomputed from ``events``)
    and delete those of them that lost their prefix."""
    touched = increment.select("session_id").distinct()
    recomputed = feat.feature_frame(events.join(touched, "session_id", "left_semi"))
    table = spark.read.parquet(path)
    touched_buckets = touched.select(_bucket(buckets).alias("bucket")).distinct()
    kept = table.join(touched_buckets, "bucket", "left_semi").join(touched, "session_id", "left_anti")
    new_parts = kept.select(*feat.FEATURE_FRAME_COLUMNS).unionByName(recomputed).withColumn("bucket", _bucket(buckets))
    new_parts = materialize(new_parts)
    # Only buckets with rows are overwritten, so an emptied one gets a row without a session.
    emptied = touched_buckets.join(new_parts.select("bucket").distinct(), "bucket", "left_anti")
    new_parts = new_parts.unionByName(materialize(emptied), allowMissingColumns=True)
    new_parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def session_features_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the feature table from rows ingested before the cutoff, then merge
    the later rows as an increment; returns the final table."""
    use_utc(spark)
    events = read_session_events(spark, folder)
    path = output or scratch_path(spark, "session_features_table")
    cutoff = F.to_timestamp(F.lit(DEFAULT_CUTOFF))
    first = events.where(F.col("ingested_at") < cutoff)
    write_feature_table(feat.feature_frame(first), path)
    merge_increment(spark, path, events, events.where(F.col("ingested_at") >= cutoff))
    return read_feature_table(spark, path)


# The merged table equals the feature table built over all events.
SESSION_FEATURES_UPSERT_SQL = SESSION_FEATURES_SQL
