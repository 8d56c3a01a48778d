"""Whitened embedding vectors: uncorrelated components of unit variance.

The covariance matrix comes from variances alone.  For every dimension and
every pair's sum, squares of the centred values are added up as exact integers;
``Var(a + b) - Var(a) - Var(b)`` is twice the covariance.  Values are centred on the
integer next to their mean before they are squared, and what the mean lies beside that
integer is taken off exactly at the end, so nothing is lost to rounding however
many vectors there are or how far from zero they lie.

Every distinct vector counts once.  What leaves the tasks is one sum per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import vectors as V
from sessioncast.session import discard, scratch_path
from sessioncast.sources.tables import read_table

SCALE = 64  # integer steps per unit of a component
OFFSET = 1_000_000  # added to each step count
COMPONENTS = 16
_LEAST = 1e-12  # share of the variance below which a component is taken for rounding


@dataclass
class Whitening:
    """What whitens a vector: its centre and the directions of the components."""

    n: int  # distinct vectors
    sums: list[int]  # of these, per dimension
    directions: np.ndarray  # a column for each component, scaled to unit variance; NaN where there is no variance
    explained: list[float | None]  # share of the variance, per component

    @property
    def centre(self) -> np.ndarray:
        """The integer next to the mean, per dimension."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """``n`` times what the mean lies above the centre."""
        return [s - self.n * c for s, c in zip(self.sums, self.centre.tolist())]

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre - np.array([r / self.n for r in self.rest])) @ self.directions


def _sums(measure):
    """A task's totals of what ``measure`` gives per batch: arrays of (first, second) index and value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int | float] = {}
        for batch in batches:
            if batch.num_rows:
                for first, values in enumerate(measure(V.matrix(batch["steps"]))):
                    for second, value in enumerate(values.tolist(), first):
                        totals[first, second] = totals.get((first, second), 0) + value
        if totals:
            values = list(totals.values())
            column = pa.array(values) if isinstance(values[0], float) else pa.array(map(Decimal, values), pa.decimal128(38))
            ends = [pa.array([at[i] for at in totals], pa.int32()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ends, column], ["first", "second", "value"])

    return run


def _total(table: DataFrame, measure, kind: str) -> dict[tuple[int, int], int | float]:
    found = table.mapInArrow(_sums(measure), f"first int, second int, value {kind}").groupBy("first", "second").agg(F.sum("value").alias("value"))
    return {(r["first"], r["second"]): r["value"] if kind == "double" else int(r["value"]) for r in found.collect()}


def centred_squares(rows: np.ndarray, centre: np.ndarray) -> Iterator[np.ndarray]:
    """For each dimension: sums of squares of its centred values, and of those of its sum with each later dimension."""
    rows = rows - centre
    rows = V.exact(rows, 4 * V.largest(rows))
    for first in range(rows.shape[1]):
        pairs = rows[:, first:] + rows[:, first : first + 1]
        pairs[:, 0] = rows[:, first]
        yield (pairs * pairs).sum(axis=0)


def fit_whitening(table: DataFrame, n: int, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn from the ``n`` vectors of ``width`` integers in ``steps``, which is read twice."""
    sums = _total(table, lambda rows: [V.exact(rows).sum(axis=0)], "decimal(38,0)")
    fit = Whitening(n, [sums[0, i] for i in range(width)], np.zeros((width, 0)), [])
    centre, rest = fit.centre, fit.rest
    squares = _total(table, lambda rows: centred_squares(rows, centre), "decimal(38,0)")
    # n * n times the variance of each dimension and of each pair's sum.
    spread = {(i, j): n * s - (rest[i] + (rest[j] if i < j else 0)) ** 2 for (i, j), s in squares.items()}
    covariance = np.zeros((width, width))
    for (i, j), both in spread.items():
        twice = both - spread[i, i] - spread[j, j] if i < j else 2 * both
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = sum(spread[i, i] for i in range(width)) / (n * n)
    varied = values > _LEAST * trace
    fit.directions = directions / np.sqrt(np.where(varied, values, np.nan))
    fit.explained = [float(max(v, 0) / trace) if trace else None for v in values]
    return fit


def identity_error(table: DataFrame, fit: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity; null without variance."""
    some = ~np.isnan(fit.directions[0])
    k = int(some.sum())
    if not k:
        return None

    def products(rows: np.ndarray) -> Iterator[np.ndarray]:
        white = np.column_stack([fit.apply(rows)[:, some], np.ones(len(rows))])
        moments = white.T @ white
        return (moments[i, i:] for i in range(k))

    found = _total(table, products, "double")
    means = np.array([found[i, k] for i in range(k)]) / fit.n
    return max(abs(found[i, j] / fit.n - means[i] * means[j] - (i == j)) for i in range(k) for j in range(i, k))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of each vector in ``embedding``.

    Null and empty vectors and those with a component that isn't a finite number take no part,
    nor do vectors of another length than most distinct ones have.  Repeated
    rows are returned as often as they occur, but vectors are learned from once.
    ``deviation`` is the exact sum of ``(n * x - sum of x) ** 2`` over the dimensions.  A component
    without variance has a null ``whitened``; ``explained`` is null if no
    dimension varies.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    steps = vectors.select("vec_id", V.scaled(F.col("embedding"), SCALE, OFFSET).alias("steps")).where(F.size("steps") > 0)
    path = scratch_path(spark, "distinct-vectors")
    steps.select("steps").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    usual = distinct.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        discard(spark, path)
        fit, error = Whitening(1, [], np.zeros((0, 0)), []), None
    else:
        steps, distinct = (table.where(F.size("steps") == usual["width"]) for table in (steps, distinct))
        fit = fit_whitening(distinct, usual["count"], usual["width"], components)
        error = identity_error(distinct, fit)
        discard(spark, path)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def measure(rows: pa.Array) -> pa.Array:
        rows = V.matrix(rows)
        centred, rest = rows - fit.centre, np.array(fit.rest)
        squares = (V.exact(centred, V.largest(centred)) ** 2).sum(axis=1).astype(object)
        products = (V.exact(centred, V.largest(rest)) * rest).sum(axis=1).astype(object)
        exact = fit.n**2 * squares - 2 * fit.n * products + sum(r * r for r in fit.rest)
        deviation = pa.array(map(Decimal, exact.tolist()), pa.decimal128(38))
        return pa.StructArray.from_arrays([deviation, V.lists(fit.apply(rows))], ["deviation", "whitened"])

    measured = steps.select("vec_id", measure("steps").alias("at")).select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "white"))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return measured.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        F.when(~F.isnan("white"), F.col("white")).alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding vector; ``deviation`` is null where 64 bits can't hold it."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
