"""Exact running totals and row positions without an unpartitioned window.

A window ordered over a whole table (or over one huge group) sends every row
to one task.  Here a large table is first range-partitioned by group and order
keys into slices, and these are written down.  The window then runs inside
each (slice, group), and the totals of the group's earlier slices are added
through a join against a table with one row per (slice, group).  Where the
slices are cut only affects balance, never the result.

Order keys must be non-null and, for a deterministic result, unique within
a group (add a tie-breaker such as a session id).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.session import materialize

# Rows a single window task handles before the table is cut into slices.
DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _order_columns(order_by: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order_by]


def running_sum(
    df: DataFrame,
    order_by: Sequence[tuple[str, bool]],
    sums: dict[str, Column],
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    written: bool = False,
) -> DataFrame:
    """Add inclusive running sums, ordered by ``order_by`` within ``partition_by``.

    ``order_by`` is a list of (column, ascending).  ``sums`` maps each output
    column name to the expression being summed.  Group columns may be null; a
    null group is a group of its own.  ``written`` tells that ``df`` is a stored
    table, which needn't be written again.
    """
    partition_by = list(partition_by)
    orders = _order_columns(order_by)
    value_cols = [f"__v_{name}" for name in sums]
    base = df.select("*", *[expr.alias(c) for expr, c in zip(sums.values(), value_cols)])
    # Written once, so that counting, cutting and summing don't compute the input again.
    base = base if written else materialize(base)
    slices = math.ceil(base.count() / max(rows_per_bucket, 1))

    def totals_along(frame: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*orders).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return frame.select("*", *[F.sum(c).over(w).alias(name) for c, name in zip(value_cols, names)])

    if slices <= 1:
        return totals_along(base, partition_by, list(sums)).drop(*value_cols)

    ranged = base.repartitionByRange(slices, *partition_by, *orders)
    ranged = materialize(ranged.withColumn("__slice", F.spark_partition_id()))
    local = totals_along(ranged, ["__slice", *partition_by], [f"__loc_{c}" for c in value_cols])
    totals = ranged.groupBy("__slice", *partition_by).agg(*[F.sum(c).alias(f"__tot_{c}") for c in value_cols])
    wt = Window.partitionBy(*partition_by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        F.col("__slice").alias("__ps"),
        *[F.col(p).alias(f"__pg_{p}") for p in partition_by],
        *[F.coalesce(F.sum(f"__tot_{c}").over(wt), F.lit(0)).alias(f"__pri_{c}") for c in value_cols],
    )
    cond = F.col("__slice") == F.col("__ps")
    for p in partition_by:
        cond = cond & F.col(p).eqNullSafe(F.col(f"__pg_{p}"))
    return local.join(prior, cond, "left").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__loc_{c}") + F.col(f"__pri_{c}")).alias(name) for c, name in zip(value_cols, sums)],
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[tuple[str, bool]],
    name: str = "position",
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    written: bool = False,
) -> DataFrame:
    """Add a 1-based position along ``order_by`` within ``partition_by``."""
    out = running_sum(df, order_by, {name: F.lit(1).cast("long")}, partition_by, rows_per_bucket, written)
    return out.withColumn(name, F.col(name).cast("long"))
