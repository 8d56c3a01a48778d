"""Bucketed running totals equal a plain window, under any partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sessioncast.operators.ordering import running_sum, with_position
from sessioncast.operators.quantiles import exact_quantiles


def _data(spark, n=3000):
    return spark.range(n).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        (F.xxhash64("id") % 1000).cast("double").alias("v"),
        F.col("id").cast("string").alias("k"),
        (F.col("id") % 5).alias("w"),
    )


def test_running_sum_matches_window_across_buckets(spark):
    df = _data(spark).repartition(7)
    got = running_sum(df, [("v", False), ("k", True)], {"cum": F.col("w")}, ["g"], rows_per_bucket=200)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("w").over(w))
    key = lambda r: (r["k"], r["g"] or "")
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_positions_have_no_gaps(spark):
    df = _data(spark, 2500)
    pos = [r["position"] for r in with_position(df, [("k", True)], rows_per_bucket=100).orderBy("k").collect()]
    assert pos == list(range(1, 2501))


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double").select(F.lit("a").alias("g"), "x")
    q = exact_quantiles(df, ["g"], "x", [0.0, 0.5, 1.0]).orderBy("k").collect()
    assert [r["quantile"] for r in q] == [1.0, 2.5, 4.0]


def test_exact_quantiles_across_buckets(spark):
    import numpy as np

    df = _data(spark, 4000)
    q = exact_quantiles(df, ["g"], "v", [0.1, 0.37, 0.5, 0.9], rows_per_bucket=150).collect()
    pdf = df.toPandas()
    for r in q:
        vals = pdf[pdf["g"].isna()]["v"] if r["g"] is None else pdf[pdf["g"] == r["g"]]["v"]
        assert abs(r["quantile"] - np.quantile(vals.to_numpy(), r["prob"])) < 1e-9
