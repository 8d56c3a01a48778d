"""Chronological train / validation / test split.

Sessions are ordered by started_at, ties by session_id, and cut at
floor(n * 0.70) and floor(n * 0.85) computed in doubles.  Nothing is sorted or
numbered for this: the two sessions at the cuts are searched for, and every other
session is compared with them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ["train", "validation", "test"]
DEFAULT_CUTS = (0.70, 0.85)
# Sessions among which a cut is looked up directly, and marks that narrow a larger range down.
DIRECT_ROWS = 100_000
MARKS = 40


def split_sizes(n: int, cuts: tuple[float, float] = DEFAULT_CUTS) -> tuple[int, int]:
    """Positions below the first bound are train, below the second validation."""
    return math.floor(n * float(cuts[0])), math.floor(n * float(cuts[1]))


def _before(key: Sequence) -> Column:
    """True for sessions ordered before the (started_at in microseconds, session_id) of another."""
    return F.struct(F.unix_micros("started_at"), "session_id") < F.struct(F.lit(key[0]).cast("long"), F.lit(key[1]).cast("string"))


def session_at(frame: DataFrame, position: int, n: int, direct_rows: int = DIRECT_ROWS) -> tuple[int, str]:
    """(started_at in microseconds, session_id) of the session at a position, from 0, of the ``n`` in order of start.

    Marks drawn from the sessions in question cut their range into parts.  Counting the
    sessions before each mark tells which part holds the position, and that part is searched on.
    Each round is two scans of two columns and divides the range by about ``MARKS``.
    """
    key = [F.unix_micros("started_at").alias("at"), F.col("session_id").alias("id")]
    inside, skipped, size, seed = frame, 0, n, 0
    while size > direct_rows:
        marks = inside.select(*key).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(MARKS).orderBy("at", "id").collect()
        counts = inside.agg(*[F.count_if(_before(m)) for m in marks]).first()
        edges = [(0, None), *zip(counts, marks), (size, None)]
        part = max(i for i, (before, _) in enumerate(edges[:-1]) if before <= position - skipped)
        (before, low), (after, high) = edges[part], edges[part + 1]
        inside = inside.where(~_before(low)) if low else inside
        inside = inside.where(_before(high)) if high else inside
        skipped, size, seed = skipped + before, after - before, seed + 1
    row = inside.select(*key).orderBy("at", "id").offset(position - skipped).first()
    return row["at"], row["id"]


def assign_splits(frame: DataFrame, cuts: tuple[float, float] = DEFAULT_CUTS, direct_rows: int = DIRECT_ROWS) -> DataFrame:
    """Add a ``split`` column to a frame with unique session_id values and started_at.

    The frame is read several times, but only these two columns of it, so it should be a stored table.
    """
    n = frame.count()
    train_end, valid_end = split_sizes(n, cuts)
    split = F.lit("test")
    for end, name in ((valid_end, "validation"), (train_end, "train")):
        if end < n:
            split = F.when(_before(session_at(frame, end, n, direct_rows)), F.lit(name)).otherwise(split)
    return frame.withColumn("split", split)


def split_summary(split_frame: DataFrame) -> DataFrame:
    """Size, UTC date range and conversion rate of each split."""
    return split_frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.date_format(F.min("started_at"), "yyyy-MM-dd").alias("start"),
        F.date_format(F.max("started_at"), "yyyy-MM-dd").alias("end"),
        F.avg("converted").alias("conversion_rate"),
    )
