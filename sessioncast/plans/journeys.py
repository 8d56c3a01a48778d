"""Reports on the way to a purchase, for those who plan interventions and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessioncast.operators import journeys
from sessioncast.session import stored, use_utc
from sessioncast.sources.tables import read_session_events

OPEN_STEPS_CTE = """
WITH e AS (
  SELECT DISTINCT session_id, event_index, timestamp_utc, is_conversion,
         lower(regexp_replace(user_action, '^\\s+|\\s+$', '', 'g')) AS action
  FROM session_events
), marked AS (
  SELECT *, action NOT IN ('purchase', 'drop') AS is_step,
         max(CAST(is_conversion = 1 AS INTEGER)) OVER (PARTITION BY session_id) AS bought,
         max(CAST(is_conversion = 1 AS INTEGER)) OVER (PARTITION BY session_id ORDER BY event_index) AS closed,
         max(timestamp_utc) OVER (PARTITION BY session_id) AS ended_at
  FROM e
), steps AS (
  SELECT *, lead(event_index) OVER (PARTITION BY session_id ORDER BY event_index) AS next_step
  FROM marked WHERE is_step AND closed = 0
)
"""

INTERVENTION_TIMING_SQL = OPEN_STEPS_CTE + """
SELECT event_index, action, count(*) AS visitors, count(*) FILTER (WHERE bought = 1) AS buyers,
       count(*) FILTER (WHERE bought = 0 AND next_step IS NULL) AS leavers,
       median(epoch_us(ended_at) - epoch_us(timestamp_utc)) FILTER (WHERE bought = 0) / 1e6 AS median_seconds_left
FROM steps GROUP BY event_index, action
"""


def intervention_timing(spark: SparkSession, folder: str) -> DataFrame:
    """After which event and action visitors leave without buying, and how much time remains to step in."""
    use_utc(spark)
    events = read_session_events(spark, folder)
    steps = stored(journeys.open_steps(events, journeys.journey_ends(events)), "open-steps")
    return journeys.intervention_timing(steps)


def journey_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The share of purchases that would be lost if an action led nowhere."""
    use_utc(spark)
    events = read_session_events(spark, folder)
    ends = stored(journeys.journey_ends(events), "journey-ends")
    return journeys.journey_attribution(stored(journeys.open_steps(events, ends), "open-steps"), ends)
