"""Feature jobs over the session_events table.

Each job takes (spark, folder) where ``folder`` holds the Parquet tables, and
returns a DataFrame.  The SQL constants state, for DuckDB over the same
tables, what each job returns; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import features as feat
from sessioncast.session import scratch_path, use_utc
from sessioncast.sources.tables import read_session_events

# ---------------------------------------------------------------- reference SQL

# Shared DuckDB text: distinct events, prefix events, and the 45-column frame.
SESSION_FEATURES_CTE = """
WITH ev AS (
  SELECT DISTINCT * FROM session_events
), pre AS (
  SELECT * FROM ev WHERE event_index <= 3 AND event_index <= session_length - 1
), outcome AS (
  SELECT session_id,
         CAST(max(CASE WHEN is_conversion = 1 THEN 1 ELSE 0 END) AS INTEGER) AS converted,
         arg_max(user_action, event_index) AS terminal_action,
         CAST(max(event_index) AS BIGINT) AS final_session_length
  FROM ev GROUP BY session_id
), agg AS (
  SELECT session_id,
    min(timestamp_utc) AS started_at,
    max(timestamp_utc) AS snapshot_at,
    CAST(max(event_index) AS BIGINT) AS observed_events,
    CAST(epoch_us(max(timestamp_utc)) - epoch_us(min(timestamp_utc)) AS DOUBLE) / 1000000.0 AS elapsed_sec,
    CAST(hour(timezone('UTC', min(timestamp_utc))) AS INTEGER) AS start_hour,
    CAST(isodow(timezone('UTC', min(timestamp_utc))) - 1 AS INTEGER) AS start_dow,
    arg_min(user_action, event_index) FILTER (WHERE user_action IS NOT NULL) AS first_action,
    arg_max(user_action, event_index) FILTER (WHERE user_action IS NOT NULL) AS last_action,
    arg_min(category, event_index) FILTER (WHERE category IS NOT NULL) AS first_category,
    arg_max(category, event_index) FILTER (WHERE category IS NOT NULL) AS last_category,
    arg_min(brand, event_index) FILTER (WHERE brand IS NOT NULL) AS first_brand,
    arg_max(brand, event_index) FILTER (WHERE brand IS NOT NULL) AS last_brand,
    arg_min(channel, event_index) FILTER (WHERE channel IS NOT NULL) AS channel,
    arg_min(device_type, event_index) FILTER (WHERE device_type IS NOT NULL) AS device_type,
    arg_min(region, event_index) FILTER (WHERE region IS NOT NULL) AS region,
    arg_min(traffic_source, event_index) FILTER (WHERE traffic_source IS NOT NULL) AS traffic_source,
    CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
    CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
    CAST(count(DISTINCT brand) AS BIGINT) AS unique_brands,
    CAST(coalesce(sum(time_spent_sec), 0) AS DOUBLE) AS total_time_spent_sec,
    avg(time_spent_sec) AS mean_time_spent_sec,
    max(time_spent_sec) AS max_time_spent_sec,
    CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price,
    avg(price) AS mean_price,
    min(price) AS min_price,
    max(price) AS max_price,
    stddev_samp(price) AS price_std,
    CAST(count(*) FILTER (WHERE user_action = 'view') AS BIGINT) AS action_count_view,
    CAST(count(*) FILTER (WHERE user_action = 'click') AS BIGINT) AS action_count_click,
    CAST(count(*) FILTER (WHERE user_action = 'wishlist') AS BIGINT) AS action_count_wishlist,
    CAST(count(*) FILTER (WHERE user_action = 'add_to_cart') AS BIGINT) AS action_count_add_to_cart
  FROM pre GROUP BY session_id
), frame AS (
  SELECT a.session_id, started_at, snapshot_at, observed_events, elapsed_sec, start_hour, start_dow,
    CAST(CASE WHEN start_dow IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    first_action, last_action, first_category, last_category, first_brand, last_brand,
    channel, device_type, region, traffic_source,
    unique_products, unique_categories, unique_brands,
    total_time_spent_sec, mean_time_spent_sec, max_time_spent_sec,
    total_time_spent_sec / CAST(greatest(observed_events, 1) AS DOUBLE) AS time_per_observed_event,
    median_price, mean_price, min_price, max_price, price_std, max_price - min_price AS price_range,
    action_count_view, action_count_click, action_count_wishlist, action_count_add_to_cart,
    CASE WHEN t.n = 0 THEN 0.0 ELSE action_count_view / CAST(t.n AS DOUBLE) END AS action_rate_view,
    CASE WHEN t.n = 0 THEN 0.0 ELSE action_count_click / CAST(t.n AS DOUBLE) END AS action_rate_click,
    CASE WHEN t.n = 0 THEN 0.0 ELSE action_count_wishlist / CAST(t.n AS DOUBLE) END AS action_rate_wishlist,
    CASE WHEN t.n = 0 THEN 0.0 ELSE action_count_add_to_cart / CAST(t.n AS DOUBLE) END
      AS action_rate_add_to_cart,
    CAST(action_count_click > 0 AS INTEGER) AS saw_click,
    CAST(action_count_wishlist > 0 AS INTEGER) AS saw_wishlist,
    CAST(action_count_add_to_cart > 0 AS INTEGER) AS saw_add_to_cart,
    o.converted, o.terminal_action, o.final_session_length
  FROM agg a
  JOIN outcome o ON o.session_id = a.session_id
  CROSS JOIN LATERAL (SELECT action_count_view + action_count_click + action_count_wishlist
                             + action_count_add_to_cart AS n) t
)
"""


def _frame_sql(columns: list[str]) -> str:
    return SESSION_FEATURES_CTE + "SELECT " + ", ".join(columns) + " FROM frame"


SESSION_FEATURES_SQL = _frame_sql(feat.FEATURE_FRAME_COLUMNS)
PREFIX_TIMING_SQL = _frame_sql(["session_id", *feat.TIMING_COLUMNS])
PREFIX_CONTEXT_SQL = _frame_sql(["session_id", *feat.CONTEXT_COLUMNS])
PREFIX_DIVERSITY_SQL = _frame_sql(["session_id", *feat.DIVERSITY_COLUMNS])
PREFIX_DWELL_SQL = _frame_sql(["session_id", *feat.DWELL_COLUMNS])
PREFIX_PRICE_SQL = _frame_sql(["session_id", *feat.PRICE_COLUMNS])
ACTION_MIX_SQL = _frame_sql(["session_id", *feat.ACTION_COLUMNS])
SESSION_PREVIEW_SQL = SESSION_FEATURES_SQL + " ORDER BY session_id LIMIT 5"

SESSION_PREFIX_SQL = """
SELECT DISTINCT session_id, event_index, session_length, user_action, timestamp_utc
FROM session_events
WHERE event_index <= 3 AND event_index <= session_length - 1
"""

SESSION_OUTCOME_SQL = """
SELECT session_id,
       CAST(max(CASE WHEN is_conversion = 1 THEN 1 ELSE 0 END) AS INTEGER) AS converted,
       arg_max(user_action, event_index) AS terminal_action,
       CAST(max(event_index) AS BIGINT) AS final_session_length
FROM session_events GROUP BY session_id
"""

CONVERSION_BY_EARLY_ACTION_SQL = SESSION_FEATURES_CTE + """
SELECT last_action, saw_add_to_cart, count(*) AS sessions, CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM frame GROUP BY last_action, saw_add_to_cart
"""

CONVERSION_BY_CONTEXT_SQL = SESSION_FEATURES_CTE + """
SELECT channel, device_type, traffic_source, count(*) AS sessions,
       CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / CAST(count(*) AS DOUBLE) AS conversion_rate,
       avg(observed_events) AS mean_observed_events
FROM frame GROUP BY channel, device_type, traffic_source
"""

DAILY_CONVERSION_TREND_SQL = SESSION_FEATURES_CTE + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS start_date, count(*) AS sessions,
       CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / CAST(count(*) AS DOUBLE) AS conversion_rate,
       avg(elapsed_sec) AS mean_elapsed_sec
FROM frame GROUP BY 1
"""

TERMINAL_ACTION_MIX_SQL = SESSION_FEATURES_CTE + """
SELECT observed_events, terminal_action, count(*) AS sessions,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY observed_events) AS DOUBLE) AS share
FROM frame GROUP BY observed_events, terminal_action
"""

PREFIX_LENGTH_SWEEP_SQL = """
WITH ev AS (SELECT DISTINCT * FROM session_events),
outcome AS (
  SELECT session_id, max(CASE WHEN is_conversion = 1 THEN 1 ELSE 0 END) AS converted
  FROM ev GROUP BY session_id
), ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 6)),
per AS (
  SELECT ks.k, e.session_id,
         max(CASE WHEN e.user_action = 'add_to_cart' THEN 1 ELSE 0 END) AS cart,
         max(e.event_index) AS observed
  FROM ks JOIN ev e ON e.event_index <= ks.k AND e.event_index <= e.session_length - 1
  GROUP BY ks.k, e.session_id
)
SELECT per.k, count(*) AS sessions, avg(o.converted) AS conversion_rate,
       avg(per.cart) AS cart_share, avg(per.observed) AS mean_observed_events
FROM per JOIN outcome o USING (session_id)
GROUP BY per.k
"""

PRODUCT_CONVERSION_SQL = """
WITH ev AS (SELECT DISTINCT * FROM session_events),
outcome AS (
  SELECT session_id, max(CASE WHEN is_conversion = 1 THEN 1 ELSE 0 END) AS converted
  FROM ev GROUP BY session_id
), pp AS (
  SELECT DISTINCT session_id, product_id FROM ev
  WHERE event_index <= 3 AND event_index <= session_length - 1 AND product_id IS NOT NULL
)
SELECT product_id, count(*) AS sessions, CAST(sum(o.converted) AS BIGINT) AS conversions,
       sum(o.converted) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM pp JOIN outcome o USING (session_id)
GROUP BY product_id
"""

DATASET_SUMMARY_SQL = SESSION_FEATURES_CTE + """
SELECT 'Event rows' AS metric, format('{:,}', (SELECT count(*) FROM ev)) AS value
UNION ALL SELECT 'Modeling sessions', format('{:,}', (SELECT count(*) FROM frame))
UNION ALL SELECT 'Prefix event cap', '3'
UNION ALL SELECT 'Positive class rate', printf('%.2f', (SELECT avg(converted) * 100 FROM frame)) || '%'
UNION ALL SELECT 'Mean observed events', printf('%.2f', (SELECT avg(observed_events) FROM frame))
UNION ALL SELECT 'Excluded terminal labels/actions', 'purchase, drop, is_conversion, drop_off_flag'
"""


# ----------------------------------------------------------------------- jobs

def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_session_events(spark, folder)


def session_features_frame(spark: SparkSession, folder: str, columns: Sequence[str] = feat.FEATURE_FRAME_COLUMNS[1:]) -> DataFrame:
    """The model frame, computed (not written): session_id and the given columns, by default all 44 others."""
    return feat.feature_frame(_events(spark, folder), columns=columns)


def session_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's early events: the first three, never its last."""
    return feat.prefix_events(_events(spark, folder))


def session_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: converted, terminal action and highest event index."""
    return feat.session_outcome(_events(spark, folder))


def prefix_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Start, snapshot, span, hour and weekday of each prefix."""
    return session_features_frame(spark, folder, feat.TIMING_COLUMNS)


def prefix_context(spark: SparkSession, folder: str) -> DataFrame:
    """First and last action, category and brand, plus the first known context."""
    return session_features_frame(spark, folder, feat.CONTEXT_COLUMNS)


def prefix_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products, categories and brands in each prefix."""
    return session_features_frame(spark, folder, feat.DIVERSITY_COLUMNS)


def prefix_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell-time statistics of each prefix."""
    return session_features_frame(spark, folder, feat.DWELL_COLUMNS)


def prefix_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics of each prefix."""
    return session_features_frame(spark, folder, feat.PRICE_COLUMNS)


def action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, shares and exposure flags of the four browsing actions."""
    return session_features_frame(spark, folder, feat.ACTION_COLUMNS)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def session_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the model frame and write it as a table (under the checkpoint
    folder unless ``output`` is given); returns the written table."""
    frame = session_features_frame(spark, folder)
    return write_table(frame, output or scratch_path(spark, "session_features"))


def session_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The model-frame rows of the five smallest session ids (a top-k report)."""
    return session_features_frame(spark, folder).orderBy("session_id").limit(5)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Six text lines describing the event table and the model frame."""
    events = _events(spark, folder)
    n_events = events.select("session_id", "event_index").distinct().agg(F.count(F.lit(1)).alias("n"))
    event_line = n_events.select(
        F.lit("Event rows").alias("metric"), F.format_number(F.col("n"), 0).alias("value")
    )
    stats = feat.feature_frame(events, columns=["converted", "observed_events"]).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("converted").alias("rate"),
        F.avg("observed_events").alias("observed"),
    )
    def line(metric: str, value) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"))

    lines = stats.select(
        F.inline(
            F.array(
                line("Modeling sessions", F.format_number("sessions", 0)),
                line("Prefix event cap", F.lit(str(feat.DEFAULT_MAX_PREFIX_EVENTS))),
                line("Positive class rate", F.concat(F.format_number(F.col("rate") * 100, 2), F.lit("%"))),
                line("Mean observed events", F.format_number("observed", 2)),
                line(
                    "Excluded terminal labels/actions",
                    F.lit("purchase, drop, is_conversion, drop_off_flag"),
                ),
            )
        )
    )
    return event_line.unionByName(lines)


def conversion_by_early_action(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate by the last early action and early add-to-cart."""
    frame = session_features_frame(spark, folder, ["last_action", "saw_add_to_cart", "converted"])
    return frame.groupBy("last_action", "saw_add_to_cart").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("long").alias("conversions"),
        (F.sum("converted") / F.count(F.lit(1))).alias("conversion_rate"),
    )


def conversion_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate by channel, device type and traffic source."""
    frame = session_features_frame(spark, folder, ["channel", "device_type", "traffic_source", "converted", "observed_events"])
    return frame.groupBy("channel", "device_type", "traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("long").alias("conversions"),
        (F.sum("converted") / F.count(F.lit(1))).alias("conversion_rate"),
        F.avg("observed_events").alias("mean_observed_events"),
    )


def daily_conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled sessions and conversion rate per UTC start date."""
    frame = session_features_frame(spark, folder, ["started_at", "elapsed_sec", "converted"])
    return frame.groupBy(F.to_date("started_at").alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("long").alias("conversions"),
        (F.sum("converted") / F.count(F.lit(1))).alias("conversion_rate"),
        F.avg("elapsed_sec").alias("mean_elapsed_sec"),
    )


def terminal_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How sessions end, by the number of early events observed."""
    frame = session_features_frame(spark, folder, ["observed_events", "terminal_action"])
    counts = frame.groupBy("observed_events", "terminal_action").agg(F.count(F.lit(1)).alias("sessions"))
    totals = frame.groupBy(F.col("observed_events").alias("_oe")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per observed_events value: at most K rows, so the join is tiny
    return (
        counts.join(F.broadcast(totals), counts["observed_events"] == totals["_oe"])
        .select(
            "observed_events", "terminal_action", "sessions", (F.col("sessions") / F.col("_n")).alias("share")
        )
    )


def prefix_length_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled sessions, conversion rate, cart share and mean observed events for K = 1..5."""
    return feat.prefix_length_sweep(_events(spark, folder), 5)


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Products seen in a session's prefix, with how often those sessions convert."""
    pairs = feat.prefix_products(_events(spark, folder))
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("long").alias("conversions"),
        (F.sum("converted") / F.count(F.lit(1))).alias("conversion_rate"),
    )
