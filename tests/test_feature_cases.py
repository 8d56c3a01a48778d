"""Hand-computed early-session features on a few edge-case sessions."""

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessioncast.operators import features as feat
from sessioncast.sources.tables import EVENT_COLUMNS, MissingColumnsError

# Made-up sessions: A is longer than the cap, stored out of order and crosses
# midnight; B has a one-event prefix; C has no prefix; D has nulls, a UTC
# offset and fractional seconds; E's only prefix action is not counted.
EVENTS_CSV = """session_id,timestamp_utc,event_index,session_length,user_action,category,brand,channel,device_type,region,traffic_source,product_id,time_spent_sec,price,is_conversion
A,2024-01-07T00:00:30.000Z,3,5,add_to_cart,toys,b2,web,mobile,north,ads,p2,30,40,0
A,2024-01-06T23:59:00.000Z,1,5,view,books,b1,web,mobile,north,ads,p1,10,10,0
A,2024-01-06T23:59:20.000Z,2,5,click,books,b1,web,mobile,north,ads,p1,20,10,0
A,2024-01-07T00:01:00.000Z,4,5,wishlist,home,b3,web,mobile,north,ads,p3,99,999,0
A,2024-01-07T00:02:00.000Z,5,5,purchase,toys,b2,web,mobile,north,ads,p2,5,40,1
B,2024-01-08T09:00:00.000Z,1,2,view,home,b3,app,tablet,south,email,p3,7,25,0
B,2024-01-08T09:00:07.000Z,2,2,drop,home,b3,app,tablet,south,email,p3,1,25,0
C,2024-01-09T10:00:00.000Z,1,1,purchase,toys,b2,web,desktop,east,direct,p2,3,40,1
D,2024-01-08T01:00:00.000+02:00,1,3,view,,,web,mobile,west,ads,p4,,10,0
D,2024-01-08T01:00:01.500+02:00,2,3,wishlist,toys,,web,mobile,west,ads,p5,,20,0
D,2024-01-08T01:00:09.000+02:00,3,3,drop,toys,b2,web,mobile,west,ads,p5,2,20,0
E,2024-01-10T12:00:00.000Z,1,2,search,books,b1,app,mobile,north,direct,p1,4,,0
E,2024-01-10T12:00:04.000Z,2,2,purchase,books,b1,app,mobile,north,direct,p1,2,10,1
"""

EXPECTED = {
    "observed_events": {"A": 3, "B": 1, "D": 2, "E": 1},
    "first_action": {"A": "view", "B": "view", "D": "view", "E": "search"},
    "last_action": {"A": "add_to_cart", "B": "view", "D": "wishlist", "E": "search"},
    "first_category": {"A": "books", "B": "home", "D": "toys", "E": "books"},
    "last_brand": {"A": "b2", "B": "b3", "D": None, "E": "b1"},
    "unique_products": {"A": 2, "B": 1, "D": 2, "E": 1},
    "unique_brands": {"A": 2, "B": 1, "D": 0, "E": 1},
    "total_time_spent_sec": {"A": 60, "B": 7, "D": 0, "E": 4},
    "mean_time_spent_sec": {"A": 20, "B": 7, "D": None, "E": 4},
    "median_price": {"A": 10, "B": 25, "D": 15, "E": None},
    "price_std": {"A": 17.320508, "B": None, "D": 7.071068, "E": None},
    "elapsed_sec": {"A": 90, "B": 0, "D": 1.5, "E": 0},
    "start_hour": {"A": 23, "B": 9, "D": 23, "E": 12},
    "start_dow": {"A": 5, "B": 0, "D": 6, "E": 2},
    "is_weekend": {"A": 1, "B": 0, "D": 1, "E": 0},
    "price_range": {"A": 30, "B": 0, "D": 10, "E": None},
    "time_per_observed_event": {"A": 20, "B": 7, "D": 0, "E": 4},
    "action_count_view": {"A": 1, "B": 1, "D": 1, "E": 0},
    "action_rate_view": {"A": 1 / 3, "B": 1, "D": 0.5, "E": 0},
    "converted": {"A": 1, "B": 0, "D": 0, "E": 1},
    "terminal_action": {"A": "purchase", "B": "drop", "D": "drop", "E": "purchase"},
    "final_session_length": {"A": 5, "B": 2, "D": 3, "E": 2},
    "saw_wishlist": {"A": 0, "B": 0, "D": 1, "E": 0},
}


@pytest.fixture(scope="module")
def events(spark):
    pdf = pd.read_csv(io.StringIO(EVENTS_CSV), dtype=str, keep_default_na=False)
    df = spark.createDataFrame(pdf.replace({"": None}))
    types = {"timestamp_utc": "timestamp", "event_index": "bigint", "session_length": "bigint",
             "time_spent_sec": "double", "price": "double", "is_conversion": "int"}
    return df.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in EVENT_COLUMNS])


def test_hand_computed_features(spark, events):
    rows = {r["session_id"]: r.asDict() for r in feat.feature_frame(events).collect()}
    assert sorted(rows) == ["A", "B", "D", "E"]  # C has no prefix
    for column, expected in EXPECTED.items():
        for session, value in expected.items():
            got = rows[session][column]
            if value is None:
                assert got is None, (column, session, got)
            elif isinstance(value, float):
                assert got == pytest.approx(value, abs=1e-6), (column, session, got)
            else:
                assert got == value, (column, session, got)


def test_frame_has_45_columns_in_order(events):
    assert feat.feature_frame(events).columns == feat.FEATURE_FRAME_COLUMNS
    assert len(feat.FEATURE_FRAME_COLUMNS) == 45
    assert len(feat.MODEL_FEATURES) == 39 and len(feat.CATEGORICAL_FEATURES) == 10


def test_missing_columns_are_named(events):
    with pytest.raises(MissingColumnsError, match="price, is_conversion"):
        feat.feature_frame(events.drop("price", "is_conversion"))


def test_repeats_and_partitioning_change_nothing(events):
    base = feat.feature_frame(events).orderBy("session_id").collect()
    noisy = events.unionByName(events.where(F.col("session_id").isin("A", "D"))).repartition(5, "price")
    assert feat.feature_frame(noisy).orderBy("session_id").collect() == base


def test_edits_after_the_prefix_change_only_outcomes(events):
    edited = events.withColumn(
        "price", F.when((F.col("session_id") == "A") & (F.col("event_index") >= 4), F.lit(1.0)).otherwise(F.col("price"))
    ).withColumn(
        "is_conversion", F.when((F.col("session_id") == "A") & (F.col("event_index") == 5), 0).otherwise(F.col("is_conversion"))
    )
    features = [c for c in feat.FEATURE_FRAME_COLUMNS if c not in feat.OUTCOME_COLUMNS]
    a = feat.feature_frame(events).select(*features).orderBy("session_id").collect()
    b = feat.feature_frame(edited).select(*features).orderBy("session_id").collect()
    assert a == b
    converted = {r["session_id"]: r["converted"] for r in feat.feature_frame(edited).collect()}
    assert converted["A"] == 0


def test_action_rates_sum_to_one_or_zero(events):
    rates = [f"action_rate_{a}" for a in feat.BROWSING_ACTIONS]
    for r in feat.feature_frame(events).select(*rates).collect():
        assert sum(r) == pytest.approx(1.0) or sum(r) == 0


def test_null_session_length_gives_no_prefix(events):
    nulled = events.withColumn(
        "session_length", F.when(F.col("session_id") == "B", F.lit(None)).otherwise(F.col("session_length"))
    )
    assert "B" not in {r["session_id"] for r in feat.feature_frame(nulled).collect()}


def test_aggregation_needs_one_exchange(events):
    plan = feat.feature_frame(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
