"""Readers for the event, feed, score-log and effects tables."""

from sessioncast.sources.tables import (
    EVENT_COLUMNS,
    MissingColumnsError,
    read_event_feed,
    read_model_effects,
    read_score_log,
    read_session_events,
    read_table,
    require_columns,
)

__all__ = [
    "EVENT_COLUMNS",
    "MissingColumnsError",
    "read_event_feed",
    "read_model_effects",
    "read_score_log",
    "read_session_events",
    "read_table",
    "require_columns",
]
