"""Helpers for columns of embedding vectors: exact integers, and matrices for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(vector: Column, factor: int, offset: int = 0) -> Column:
    """``floor(factor * x) + offset`` of each component, as 64-bit integers; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + offset))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a list column without nulls, all of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def lists(rows: np.ndarray) -> pa.ListArray:
    """A list column from the rows of a matrix."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(rows.ravel()))


def largest(rows: np.ndarray) -> int:
    """The largest magnitude in an integer matrix, 0 if it is empty."""
    return max(int(rows.max(initial=0)), -int(rows.min(initial=0)))


def exact(rows: np.ndarray, factor: int = 1) -> np.ndarray:
    """The integer matrix, as Python integers if sums of its products with numbers up to ``factor`` may leave 64 bits."""
    return rows if rows.size * largest(rows) * factor < 1 << 62 else rows.astype(object)


def require_range(rows: np.ndarray, bits: int = 62) -> None:
    """Fail if a row's sum of squares might leave ``bits`` bits, instead of returning wrong integers."""
    if rows.shape[-1] * largest(rows) ** 2 >> bits:
        raise OverflowError("vector components are too large for exact 64-bit results")
