"""Exact, interpolated quantiles per group without one big buffer.

A whole-column ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are counted per (group, value), running
counts give each distinct value its range of ranks, and the two ranks around
each requested quantile are looked up through a join against a small target
table (groups x quantiles).  The result is the linear interpolation
``lo + (hi - lo) * frac`` at position ``p * (n - 1)`` of the ascending values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running_sum

# Target tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_TARGET_ROWS = 200_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows (group..., k, prob, n, quantile) for each group and each probs[k].

    Null values are ignored; groups without values are absent.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("v"))
    counts = vals.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("cnt"))
    return count_quantiles(counts, group_cols, probs, rows_per_bucket)


def count_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    written: bool = False,
) -> DataFrame:
    """The same from rows (group..., v, cnt): how often each value occurs.  ``written`` tells that this is a stored table."""
    group_cols = list(group_cols)
    ranked = running_sum(counts, [("v", True)], {"cum": F.col("cnt")}, group_cols, rows_per_bucket, written)
    ranked = ranked.select(*group_cols, "v", (F.col("cum") - F.col("cnt")).alias("r0"), (F.col("cum") - 1).alias("r1"))
    return ranked_quantiles(ranked, counts.groupBy(*group_cols).agg(F.sum("cnt").alias("n")), group_cols, probs)


def ranked_quantiles(ranked: DataFrame, sizes: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The same from rows (group..., v, r0, r1), a value's first and last rank from 0, and (group..., n)."""
    group_cols = list(group_cols)
    prob_structs = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(p)).alias("prob")) for k, p in enumerate(probs)])
    targets = sizes.select(*group_cols, "n", F.inline(prob_structs))
    pos = F.col("prob") * (F.col("n") - 1).cast("double")
    targets = targets.select(
        *group_cols,
        "k",
        "prob",
        "n",
        F.floor(pos).cast("long").alias("lo_rank"),
        (pos - F.floor(pos)).alias("frac"),
    ).withColumn("hi_rank", F.least(F.col("lo_rank") + 1, F.col("n") - 1))
    lookups = targets.select(
        *[F.col(g).alias(f"__t_{g}") for g in group_cols],
        "k",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.col("lo_rank").alias("rank")),
                F.struct(F.lit("hi").alias("side"), F.col("hi_rank").alias("rank")),
            )
        ).alias("t"),
    ).select(*[f"__t_{g}" for g in group_cols], "k", "t.side", "t.rank")

    n_targets = sizes.count() * len(probs) * 2
    lookups = F.broadcast(lookups) if n_targets <= BROADCAST_TARGET_ROWS else lookups
    cond = (F.col("rank") >= F.col("r0")) & (F.col("rank") <= F.col("r1"))
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__t_{g}"))
    found = ranked.join(lookups, cond).select(*group_cols, "k", "side", "v")
    picked = found.groupBy(*group_cols, "k").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi_v"),
    )
    cond2 = F.lit(True)
    t = targets.select(*[F.col(g).alias(f"__s_{g}") for g in group_cols], F.col("k").alias("__s_k"), "prob", "n", "frac")
    for g in group_cols:
        cond2 = cond2 & F.col(g).eqNullSafe(F.col(f"__s_{g}"))
    out = picked.join(t, cond2 & (F.col("k") == F.col("__s_k")))
    return out.select(
        *group_cols,
        F.col("k").cast("int").alias("k"),
        "prob",
        "n",
        (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * F.col("frac")).alias("quantile"),
    )
