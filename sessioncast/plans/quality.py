"""Event-table hygiene jobs: de-duplication, ordering and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessioncast.operators import quality as q
from sessioncast.plans.features import write_table
from sessioncast.session import scratch_path, use_utc
from sessioncast.sources.tables import read_session_events

_KNOWN = ", ".join(f"'{a}'" for a in q.KNOWN_ACTIONS)

EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM session_events"

ORDERED_EVENTS_SQL = """
SELECT session_id, event_index, user_action, timestamp_utc,
       CAST(row_number() OVER (ORDER BY session_id, event_index) AS BIGINT) AS position
FROM (SELECT DISTINCT session_id, event_index, user_action, timestamp_utc FROM session_events)
"""

EVENT_QUALITY_REPORT_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM session_events),
s AS (
  SELECT session_id, count(*) AS n, max(session_length) AS sl, count(session_length) AS nn
  FROM ev GROUP BY session_id
), lagged AS (
  SELECT timestamp_utc, lag(timestamp_utc) OVER (PARTITION BY session_id ORDER BY event_index) AS prev
  FROM ev
)
SELECT 'rows' AS check_name, CAST((SELECT count(*) FROM session_events) AS BIGINT) AS value
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM session_events) - (SELECT count(*) FROM ev) AS BIGINT)
UNION ALL SELECT 'sessions', CAST((SELECT count(*) FROM s) AS BIGINT)
UNION ALL SELECT 'null_session_length_sessions', CAST((SELECT count(*) FROM s WHERE nn < n) AS BIGINT)
UNION ALL SELECT 'gap_sessions', CAST((SELECT count(*) FROM s WHERE sl IS NOT NULL AND sl <> n) AS BIGINT)
UNION ALL SELECT 'late_rows', CAST((SELECT count(*) FROM ev
    WHERE epoch_us(ingested_at) - epoch_us(timestamp_utc) > 3600000000) AS BIGINT)
UNION ALL SELECT 'backward_time_events', CAST((SELECT count(*) FROM lagged WHERE timestamp_utc < prev) AS BIGINT)
UNION ALL SELECT 'unknown_actions', CAST((SELECT count(*) FROM ev
    WHERE user_action IS NULL OR user_action NOT IN ({_KNOWN})) AS BIGINT)
UNION ALL SELECT 'null_price_events', CAST((SELECT count(*) FROM ev WHERE price IS NULL) AS BIGINT)
UNION ALL SELECT 'null_time_spent_events', CAST((SELECT count(*) FROM ev WHERE time_spent_sec IS NULL) AS BIGINT)
"""

SESSION_INTEGRITY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM session_events),
s AS (
  SELECT session_id, CAST(count(*) AS BIGINT) AS events, min(event_index) AS min_index,
         max(event_index) AS max_index, max(session_length) AS stated_length,
         min(session_length) AS min_len, count(session_length) AS nn
  FROM ev GROUP BY session_id
)
SELECT session_id, events, min_index, max_index, stated_length,
       nn < events AS missing_length,
       (max_index > events OR min_index > 1) AS has_gap,
       (stated_length IS NOT NULL AND stated_length <> events) AS length_mismatch
FROM s
WHERE nn < events OR coalesce(min_len <> stated_length, false)
   OR (stated_length IS NOT NULL AND stated_length <> events)
   OR NOT (min_index = 1 AND max_index = events)
"""

LATE_ARRIVALS_SQL = """
WITH ev AS (
  SELECT DISTINCT *, (epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1000000.0 AS delay
  FROM session_events
)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_sec,
       count(*) FILTER (WHERE delay > 3600) / CAST(count(*) AS DOUBLE) AS late_share
FROM ev GROUP BY 1
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_session_events(spark, folder)


def event_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the event table without repeated rows; returns the written table."""
    # dealt out by event first: copies are few, so looking for them in each file would only sort whole rows twice
    cleaned = q.distinct_events(_events(spark, folder).repartition("session_id", "event_index"))
    return write_table(cleaned, output or scratch_path(spark, "session_events_clean"))


def ordered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct event numbered by session_id, then event_index."""
    return q.ordered_events(_events(spark, folder))


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per named data-quality check with its count."""
    return q.quality_report(_events(spark, folder))


def session_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose events do not form a complete, consistent sequence."""
    return q.session_integrity(_events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: events, late events, largest delay and late share."""
    return q.late_arrivals(_events(spark, folder))
