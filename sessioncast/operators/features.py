"""Early-session features and session outcomes.

A session's prefix is its events with ``event_index <= K`` and
``event_index <= session_length - 1``: at most its first K events, never its
last, and none at all when ``session_length`` is null.  Repeated rows (equal
in session_id and event_index) are one event.

Everything is computed by ONE aggregation keyed by session_id:

* the prefix events are gathered with ``collect_set`` of a struct.  Copies of
  an event are equal in every column, so the set holds each prefix event once
  and never more than K elements - the buffer is bounded even for a session
  holding a large share of all rows, and partial aggregation applies;
* the outcome (converted, terminal action, highest index) uses ``max`` and
  ``max_by``, which copies cannot change, so no separate de-duplication
  shuffle is needed.

All prefix statistics are then derived from the small sorted array with
built-in higher-order functions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.columns import (
    array_first,
    array_last,
    array_mean,
    array_median,
    array_stddev_samp,
    array_sum,
    field_values,
    non_null,
    safe_ratio,
    seconds_between,
    utc_hour,
    utc_weekday,
)
from sessioncast.sources.tables import EVENT_COLUMNS, require_columns

DEFAULT_MAX_PREFIX_EVENTS = 3

# Browsing actions that are counted, in output order.
BROWSING_ACTIONS = ["view", "click", "wishlist", "add_to_cart"]
# Actions with an exposure flag (every counted action but view).
FLAGGED_ACTIONS = ["click", "wishlist", "add_to_cart"]

PREFIX_FIELDS = [
    "event_index",
    "timestamp_utc",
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
]

TIMING_COLUMNS = [
    "started_at",
    "snapshot_at",
    "observed_events",
    "elapsed_sec",
    "start_hour",
    "start_dow",
    "is_weekend",
]
CONTEXT_COLUMNS = [
    "first_action",
    "last_action",
    "first_category",
    "last_category",
    "first_brand",
    "last_brand",
    "channel",
    "device_type",
    "region",
    "traffic_source",
]
DIVERSITY_COLUMNS = ["unique_products", "unique_categories", "unique_brands"]
DWELL_COLUMNS = [
    "total_time_spent_sec",
    "mean_time_spent_sec",
    "max_time_spent_sec",
    "time_per_observed_event",
]
PRICE_COLUMNS = ["median_price", "mean_price", "min_price", "max_price", "price_std", "price_range"]
ACTION_COLUMNS = (
    [f"action_count_{a}" for a in BROWSING_ACTIONS]
    + [f"action_rate_{a}" for a in BROWSING_ACTIONS]
    + [f"saw_{a}" for a in FLAGGED_ACTIONS]
)
OUTCOME_COLUMNS = ["converted", "terminal_action", "final_session_length"]

FEATURE_FRAME_COLUMNS = (
    ["session_id"]
    + TIMING_COLUMNS
    + CONTEXT_COLUMNS
    + DIVERSITY_COLUMNS
    + DWELL_COLUMNS
    + PRICE_COLUMNS
    + ACTION_COLUMNS
    + OUTCOME_COLUMNS
)

# The event field that each prefix column is made from, besides event_index.
COLUMN_FIELDS = {
    **dict.fromkeys(TIMING_COLUMNS, "timestamp_utc"),
    "observed_events": "event_index",
    **{f"{end}_{name}": field for end in ("first", "last") for name, field in [("action", "user_action"), ("category", "category"), ("brand", "brand")]},
    **{c: c for c in ("channel", "device_type", "region", "traffic_source")},
    "unique_products": "product_id",
    "unique_categories": "category",
    "unique_brands": "brand",
    **dict.fromkeys(DWELL_COLUMNS, "time_spent_sec"),
    **dict.fromkeys(PRICE_COLUMNS, "price"),
    **dict.fromkeys(ACTION_COLUMNS, "user_action"),
}

# Columns kept out of the model: the key, both timestamps and the outcome.
NON_FEATURE_COLUMNS = ["session_id", "started_at", "snapshot_at", *OUTCOME_COLUMNS]
CATEGORICAL_FEATURES = CONTEXT_COLUMNS
NUMERIC_FEATURES = [
    c for c in FEATURE_FRAME_COLUMNS if c not in NON_FEATURE_COLUMNS and c not in CATEGORICAL_FEATURES
]
MODEL_FEATURES = [c for c in FEATURE_FRAME_COLUMNS if c not in NON_FEATURE_COLUMNS]


def in_prefix(max_prefix_events: int = DEFAULT_MAX_PREFIX_EVENTS) -> Column:
    """True for prefix events; null (so never kept) when session_length is null."""
    idx = F.col("event_index")
    return (idx <= F.lit(max_prefix_events)) & (idx <= F.col("session_length") - 1)


def prefix_events(events: DataFrame, max_prefix_events: int = DEFAULT_MAX_PREFIX_EVENTS) -> DataFrame:
    """One row per distinct prefix event."""
    cols = ["session_id", "event_index", "session_length", "user_action", "timestamp_utc"]
    return (
        events.where(in_prefix(max_prefix_events))
        .select(*cols)
        .dropDuplicates(["session_id", "event_index"])
    )


def session_aggregate(
    events: DataFrame,
    max_prefix_events: int = DEFAULT_MAX_PREFIX_EVENTS,
    fields: Collection[str] = PREFIX_FIELDS,
) -> DataFrame:
    """One row per session: its sorted prefix array, with ``event_index`` and the given fields, plus its outcome."""
    require_columns(events, EVENT_COLUMNS, "event table")
    prefix_struct = F.struct(*[F.col(c) for c in PREFIX_FIELDS if c == "event_index" or c in fields])
    agg = events.groupBy("session_id").agg(
        F.collect_set(F.when(in_prefix(max_prefix_events), prefix_struct)).alias("_prefix"),
        F.max(F.when(F.col("is_conversion") == 1, 1).otherwise(0)).cast("int").alias("converted"),
        F.max_by("user_action", "event_index").alias("terminal_action"),
        F.max("event_index").cast("long").alias("final_session_length"),
    )
    return agg.withColumn("_prefix", F.array_sort("_prefix"))


def _limit_prefix(p: Column, k: int | None) -> Column:
    return p if k is None else F.filter(p, lambda x: x["event_index"] <= F.lit(k))


def timing_columns(p: Column) -> list[Column]:
    ts = field_values(p, "timestamp_utc")
    started = F.array_min(ts)
    snapshot = F.array_max(ts)
    dow = utc_weekday(started)
    return [
        started.alias("started_at"),
        snapshot.alias("snapshot_at"),
        array_last(p)["event_index"].cast("long").alias("observed_events"),
        seconds_between(started, snapshot).alias("elapsed_sec"),
        utc_hour(started).alias("start_hour"),
        dow.alias("start_dow"),
        dow.isin(5, 6).cast("int").alias("is_weekend"),
    ]


def context_columns(p: Column) -> list[Column]:
    out = []
    for src, name in [("user_action", "action"), ("category", "category"), ("brand", "brand")]:
        vals = non_null(field_values(p, src))
        out.append(array_first(vals).alias(f"first_{name}"))
        out.append(array_last(vals).alias(f"last_{name}"))
    for src in ["channel", "device_type", "region", "traffic_source"]:
        out.append(array_first(non_null(field_values(p, src))).alias(src))
    return out


def diversity_columns(p: Column) -> list[Column]:
    return [
        F.size(F.array_distinct(non_null(field_values(p, src)))).cast("long").alias(name)
        for src, name in [
            ("product_id", "unique_products"),
            ("category", "unique_categories"),
            ("brand", "unique_brands"),
        ]
    ]


def dwell_columns(p: Column) -> list[Column]:
    vals = non_null(field_values(p, "time_spent_sec"))
    total = array_sum(vals)
    observed = array_last(p)["event_index"]
    return [
        total.alias("total_time_spent_sec"),
        array_mean(vals).alias("mean_time_spent_sec"),
        F.array_max(vals).alias("max_time_spent_sec"),
        (total / F.greatest(observed, F.lit(1)).cast("double")).alias("time_per_observed_event"),
    ]


def price_columns(p: Column) -> list[Column]:
    vals = non_null(field_values(p, "price"))
    lo = F.array_min(vals)
    hi = F.array_max(vals)
    return [
        array_median(vals).alias("median_price"),
        array_mean(vals).alias("mean_price"),
        lo.alias("min_price"),
        hi.alias("max_price"),
        array_stddev_samp(vals).alias("price_std"),
        (hi - lo).alias("price_range"),
    ]


def _equals(value: str):
    return lambda v: v == F.lit(value)


def action_columns(p: Column) -> list[Column]:
    actions = field_values(p, "user_action")
    counts = {a: F.size(F.filter(actions, _equals(a))).cast("long") for a in BROWSING_ACTIONS}
    total = sum(counts.values(), F.lit(0).cast("long"))
    out = [counts[a].alias(f"action_count_{a}") for a in BROWSING_ACTIONS]
    out += [safe_ratio(counts[a], total).alias(f"action_rate_{a}") for a in BROWSING_ACTIONS]
    out += [(counts[a] > 0).cast("int").alias(f"saw_{a}") for a in FLAGGED_ACTIONS]
    return out


def prefix_columns(sessions: DataFrame, columns: Sequence[str], max_prefix_events: int | None = None) -> DataFrame:
    """session_id and the given model-frame columns of gathered sessions, where a prefix is left after a smaller cap."""
    p = _limit_prefix(F.col("_prefix"), max_prefix_events)
    made = timing_columns(p) + context_columns(p) + diversity_columns(p) + dwell_columns(p) + price_columns(p) + action_columns(p)
    named = dict(zip(FEATURE_FRAME_COLUMNS[1:], [*made, *OUTCOME_COLUMNS]))
    return sessions.where(F.size(p) > 0).select("session_id", *[named[c] for c in columns])


def feature_frame(
    events: DataFrame,
    max_prefix_events: int = DEFAULT_MAX_PREFIX_EVENTS,
    columns: Sequence[str] = FEATURE_FRAME_COLUMNS[1:],
) -> DataFrame:
    """The early-session model frame, one row per session with a prefix: session_id and the given columns.

    Only the event fields that these columns are made from are read and moved.
    """
    fields = {COLUMN_FIELDS[c] for c in columns if c not in OUTCOME_COLUMNS}
    return prefix_columns(session_aggregate(events, max_prefix_events, fields), columns)


def session_outcome(events: DataFrame) -> DataFrame:
    """One row per session over all its events: converted, terminal action, highest index."""
    return events.groupBy("session_id").agg(
        F.max(F.when(F.col("is_conversion") == 1, 1).otherwise(0)).cast("int").alias("converted"),
        F.max_by("user_action", "event_index").alias("terminal_action"),
        F.max("event_index").cast("long").alias("final_session_length"),
    )


def prefix_length_sweep(events: DataFrame, max_k: int = 5) -> DataFrame:
    """Modelled population and early signals for every prefix cap K in 1..max_k.

    One aggregation gathers prefixes at the largest cap; each smaller cap is a
    filter of that small array, so the sweep costs one shuffle.
    """
    agg = session_aggregate(events, max_k, ["user_action"])
    rows = []
    for k in range(1, max_k + 1):
        p = _limit_prefix(F.col("_prefix"), k)
        rows.append(
            F.struct(
                F.lit(k).alias("k"),
                F.size(p).alias("n"),
                F.exists(p, lambda x: x["user_action"] == F.lit("add_to_cart")).cast("int").alias("cart"),
                array_last(p)["event_index"].alias("observed"),
            )
        )
    per_k = agg.select("converted", F.explode(F.array(*rows)).alias("r")).where(F.col("r.n") > 0)
    return (
        per_k.groupBy(F.col("r.k").alias("k"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("converted").alias("conversion_rate"),
            F.avg("r.cart").alias("cart_share"),
            F.avg("r.observed").alias("mean_observed_events"),
        )
        .select(F.col("k").cast("int"), "sessions", "conversion_rate", "cart_share", "mean_observed_events")
    )


def prefix_products(events: DataFrame, max_prefix_events: int = DEFAULT_MAX_PREFIX_EVENTS) -> DataFrame:
    """(product_id, session_id, converted) for each distinct product in each prefix."""
    agg = session_aggregate(events, max_prefix_events, ["product_id"])
    products = F.array_distinct(non_null(field_values(F.col("_prefix"), "product_id")))
    return agg.select("session_id", "converted", F.explode(products).alias("product_id"))
