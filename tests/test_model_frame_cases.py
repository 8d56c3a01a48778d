"""Splits and preprocessing on small hand-built inputs."""

import re

import pytest
from pyspark.sql import functions as F

from sessioncast.operators import preprocess as pp
from sessioncast.operators.splits import assign_splits, session_at, split_sizes
from sessioncast.plans import features


def test_ninety_sessions_split_62_14_14(spark):
    frame = spark.range(90).select(
        F.format_string("s%03d", "id").alias("session_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 30).alias("started_at"),
    )
    counts = {r["split"]: r["count"] for r in assign_splits(frame, direct_rows=20).groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 14, "test": 14}
    assert split_sizes(90) == (62, 76)


def test_splits_are_ordered_by_start_then_session(spark):
    frame = spark.range(200).select(
        F.format_string("s%03d", (F.col("id") * 37) % 200).alias("session_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 50).alias("started_at"),
    )
    rows = assign_splits(frame, direct_rows=30).orderBy("started_at", "session_id").collect()
    order = {"train": 0, "validation": 1, "test": 2}
    seq = [order[r["split"]] for r in rows]
    assert seq == sorted(seq)


def test_sessions_that_start_together_are_found_by_id(spark):
    names = [f"{n:04x}é" for n in range(3_000)]
    frame = spark.createDataFrame([(name, n % 3 // 2) for n, name in enumerate(names)], "session_id string, at int")
    frame = frame.select("session_id", F.timestamp_seconds("at").alias("started_at"))
    order = [n for n in names if int(n[:4], 16) % 3 < 2] + [n for n in names if int(n[:4], 16) % 3 == 2]
    for position in (0, 1_234, 1_999, 2_000, 2_999):
        assert session_at(frame, position, 3_000, direct_rows=5)[1] == order[position]
    assert assign_splits(frame.where("false")).count() == 0


def test_a_column_reads_only_its_fields(spark, data_dir):
    for job, fields in ((features.prefix_price, {"price"}), (features.prefix_timing, {"timestamp_utc"}), (features.action_mix, {"user_action"})):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        read = set(re.search(r"ReadSchema: struct<([^>]*)>", plan)[1].replace(":", ",").split(",")[::2])
        assert read == {"session_id", "event_index", "session_length", *fields}


def test_median_and_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    counts = pp.value_counts(df, ["x"])
    assert pp.fit_medians(counts).first()["fill_value"] == 2.5
    scale = pp.fit_scaling(counts.where(F.col("value").isNotNull()), pp.fit_medians(counts)).first()
    assert scale["mean"] == 2.5 and scale["scale"] == pytest.approx(1.118034, abs=1e-6)
    const = pp.value_counts(spark.createDataFrame([(3.1,), (3.1,), (None,)], "x double"), ["x"])
    assert pp.fit_scaling(const, pp.fit_medians(const)).first()["scale"] == 1.0


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("c", None), (None, None)], "c string, d string")
    modes = pp.fit_modes(pp.value_counts(df, categorical=["c", "d"]))
    assert {r["feature"]: r["fill_value"] for r in modes.collect()} == {"c": "a", "d": None}


def test_rare_levels_share_the_last_slot(spark):
    rows = [("a",)] * 20 + [("b",)] * 25 + [("c",)] * 19 + [("d",)]
    train = spark.createDataFrame(rows, "c string")
    counts = pp.value_counts(train, categorical=["c"])
    levels = {r["level"]: (r["slot"], r["infrequent"]) for r in pp.fit_levels(counts, pp.fit_modes(counts)).collect()}
    assert levels == {"a": (0, False), "b": (1, False), "c": (2, True), "d": (2, True)}


def test_balanced_weights(spark):
    train = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "converted int")
    w = {r["converted"]: r["weight"] for r in pp.class_weights(train).collect()}
    assert w == {0: 0.625, 1: 2.5}
