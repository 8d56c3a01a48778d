"""Groups without conversions, emptied buckets, late events and CSV files, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sessioncast.plans import scores, upsert
from sessioncast.sources.csv_events import read_csv_events
from sessioncast.sources.tables import EVENT_COLUMNS, MissingColumnsError

SCORES = "model_name string, session_id string, split string, score double, converted int"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def scored(spark):
    # Model a converts nowhere; model b has one conversion in each split.
    rows = [(m, f"{m}{s}{i}", s, i / 10, int(m == "b" and i == 3)) for m in "ab" for s in ("validation", "test") for i in range(1, 5)]
    return spark.createDataFrame(rows, SCORES)


def test_quality_gate(spark, scored, tmp_path):
    scored.withColumn("scored_at", F.lit(START)).write.parquet(str(tmp_path / "score_log.parquet"))
    gate = scores.model_quality_gate(spark, str(tmp_path))
    row = gate.first()
    assert (row.model, row.valid_pr_auc, row.drop, row.passed) == ("b", 0.5, 0.0, True)
    scores.require_quality(gate)
    with pytest.raises(scores.QualityGateError):
        scores.require_quality(gate.withColumn("passed", F.lit(False)))


def events(spark, rows):
    """Events from (session, index, length, hours after the start)."""
    values = {"category": "c", "brand": "b", "channel": "web", "device_type": "d", "region": "r", "traffic_source": "t", "product_id": "p"}
    frame = spark.createDataFrame([(s, i, n, START + dt.timedelta(hours=h)) for s, i, n, h in rows], "session_id string, event_index long, session_length long, timestamp_utc timestamp")
    frame = frame.withColumns({c: F.lit(v) for c, v in values.items()})
    frame = frame.withColumns({"user_action": F.lit("view"), "time_spent_sec": F.lit(1.0), "price": F.lit(2.0), "is_conversion": F.lit(0)})
    return frame.select(*EVENT_COLUMNS, F.lit(0).alias("drop_off_flag"), F.col("timestamp_utc").alias("ingested_at"))


def test_upsert_deletes_the_only_session_of_a_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    before = events(spark, [("a", 1, 3, 0), ("a", 2, 3, 1), ("b", 1, 3, 0)])
    upsert.write_feature_table(upsert.feat.feature_frame(before), path, 1_000)
    # Session a turns out to have had one event only, so it has no prefix.
    after = events(spark, [("a", 1, 1, 0), ("b", 1, 3, 0)])
    upsert.merge_increment(spark, path, after, after.where("session_id = 'a'"), 1_000)
    assert [r.session_id for r in upsert.read_feature_table(spark, path).collect()] == ["b"]


def test_csv_events(spark, tmp_path):
    header = ["extra", *reversed(EVENT_COLUMNS)]
    fields = {"session_id": "007", "timestamp_utc": "2024-03-01T10:00:00.5", "event_index": "2", "user_action": " View", "brand": '"a ""b"",\nc"', "region": "NA", "is_conversion": "0"}
    first = fields | {"event_index": "1", "timestamp_utc": "2024-03-01 12:00:00+02:00", "price": "3.5"}
    lines = [",".join(header)] + [",".join(row.get(c, "") for c in header) for row in (fields, first)]
    (tmp_path / "events.csv").write_text("\n".join(lines) + "\n")
    one, two = read_csv_events(spark, str(tmp_path / "events.csv")).collect()
    assert (one.session_id, one.event_index, one.price, two.brand, two.region, two.user_action) == ("007", 1, 3.5, 'a "b",\nc', None, " View")
    assert (two.timestamp_utc - one.timestamp_utc) == dt.timedelta(microseconds=500_000)
    (tmp_path / "short.csv").write_text("session_id\n1\n")
    with pytest.raises(MissingColumnsError, match="price"):
        read_csv_events(spark, str(tmp_path / "short.csv"))
    with pytest.raises(Exception, match="nowhere"):
        read_csv_events(spark, str(tmp_path / "nowhere"))
