"""Data-quality operators over the event table.

Every check is an aggregation with partial (map-side) aggregation, so a hot
session or a hot arrival day costs no more than any other key.  The one
order-dependent check, backward time, compares each event with its
predecessor through exact global positions and an equi-join on position,
instead of a window over whole sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.operators.ordering import DEFAULT_ROWS_PER_BUCKET, with_position

# Every action the event table may carry, exactly as stored.
KNOWN_ACTIONS = ["view", "click", "wishlist", "add_to_cart", "search", "compare", "purchase", "drop"]

# An event is late when it reached the table more than an hour after it happened.
LATE_AFTER_SECONDS = 3600


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (session_id, event_index); copies are equal in every column."""
    return events.dropDuplicates(["session_id", "event_index"])


def ordered_events(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct events numbered 1..n by session_id, then event_index."""
    ev = distinct_events(events).select("session_id", "event_index", "user_action", "timestamp_utc")
    return with_position(ev, [("session_id", True), ("event_index", True)], "position", (), rows_per_bucket)


def _delay_seconds() -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("timestamp_utc")) / F.lit(1_000_000.0)


def backward_time_events(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct events stamped earlier than the same session's previous event."""
    pos = ordered_events(events, rows_per_bucket).select("session_id", "event_index", "timestamp_utc", "position")
    prev = pos.select(
        F.col("session_id").alias("_prev_session"),
        (F.col("position") + 1).alias("_next_position"),
        F.col("timestamp_utc").alias("_prev_ts"),
    )
    joined = pos.join(
        prev,
        (pos["position"] == prev["_next_position"]) & (pos["session_id"] == prev["_prev_session"]),
    )
    return joined.where(F.col("timestamp_utc") < F.col("_prev_ts")).select("session_id", "event_index")


def session_checks(events: DataFrame) -> DataFrame:
    """Per-session consistency figures over distinct events."""
    ev = distinct_events(events)
    agg = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_index").alias("min_index"),
        F.max("event_index").alias("max_index"),
        F.max("session_length").alias("stated_length"),
        F.min("session_length").alias("_min_length"),
        F.count("session_length").alias("_non_null_lengths"),
    )
    return agg.select(
        "session_id",
        "events",
        "min_index",
        "max_index",
        "stated_length",
        (F.col("_non_null_lengths") < F.col("events")).alias("missing_length"),
        ((F.col("max_index") > F.col("events")) | (F.col("min_index") > 1)).alias("has_gap"),
        (F.col("stated_length").isNotNull() & (F.col("stated_length") != F.col("events"))).alias(
            "length_mismatch"
        ),
        (F.col("_min_length") != F.col("stated_length")).alias("_length_varies"),
    )


def session_integrity(events: DataFrame) -> DataFrame:
    """Sessions whose stored events do not form a complete, consistent sequence."""
    checks = session_checks(events)
    bad_sequence = ~((F.col("min_index") == 1) & (F.col("max_index") == F.col("events")))
    problem = (
        F.col("missing_length")
        | F.coalesce(F.col("_length_varies"), F.lit(False))
        | F.col("length_mismatch")
        | bad_sequence
    )
    return checks.where(problem).drop("_length_varies")


def quality_report(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Counts of data-quality problems, one (check_name, value) row per check."""
    ev = distinct_events(events)
    raw = events.agg(F.count(F.lit(1)).alias("rows"))
    per_event = ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_delay_seconds() > LATE_AFTER_SECONDS).alias("late_rows"),
        F.count_if(~F.coalesce(F.col("user_action").isin(*KNOWN_ACTIONS), F.lit(False))).alias("unknown_actions"),
        F.count_if(F.col("price").isNull()).alias("null_price_events"),
        F.count_if(F.col("time_spent_sec").isNull()).alias("null_time_spent_events"),
    )
    per_session = session_checks(events).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("missing_length").alias("null_session_length_sessions"),
        F.count_if(F.col("stated_length").isNotNull() & (F.col("stated_length") != F.col("events"))).alias(
            "gap_sessions"
        ),
    )
    backward = backward_time_events(events, rows_per_bucket).agg(
        F.count(F.lit(1)).alias("backward_time_events")
    )

    def rows(df: DataFrame, names: list[str], extra: dict[str, F.Column] | None = None) -> DataFrame:
        cols = {n: F.col(n) for n in names}
        cols.update(extra or {})
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(n).alias("check_name"), c.cast("long").alias("value"))
                        for n, c in cols.items()
                    ]
                )
            )
        )

    raw_rows = rows(raw, ["rows"])
    event_rows = rows(
        per_event, ["late_rows", "unknown_actions", "null_price_events", "null_time_spent_events"]
    )
    session_rows = rows(per_session, ["sessions", "null_session_length_sessions", "gap_sessions"])
    # rows minus distinct events, as a sum over a two-row union (no join needed)
    repeated_rows = (
        raw.select(F.col("rows").alias("v"))
        .unionByName(per_event.select((-F.col("events")).alias("v")))
        .agg(F.lit("repeated_rows").alias("check_name"), F.sum("v").cast("long").alias("value"))
    )
    return (
        raw_rows.unionByName(repeated_rows)
        .unionByName(session_rows)
        .unionByName(event_rows)
        .unionByName(rows(backward, ["backward_time_events"]))
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC arrival date: events, late events, the largest delay and the late share."""
    ev = distinct_events(events)
    delay = _delay_seconds()
    return ev.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late_rows"),
        F.max(delay).alias("max_delay_sec"),
        (F.count_if(delay > LATE_AFTER_SECONDS) / F.count(F.lit(1))).alias("late_share"),
    )
