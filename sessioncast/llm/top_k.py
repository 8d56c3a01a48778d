"""Exact search for the vectors with the largest inner products with given ones.

A vector is summarised by the mean and the deviation of its segments.  Two
segments are at least as far apart as their means and deviations differ, which
bounds their inner product from above.  Bounds are taken from coarse to fine: a pair of
vectors goes on to shorter segments, and in the end to the exact inner product, only
while its bound reaches the k-th best score that its query has so far.

Queries are compared with all vectors in blocks.  Each block is a pass over the vectors, in which
every task returns its k best per query, so neither vectors nor pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessioncast.llm import vectors as V
from sessioncast.session import scratch_path
from sessioncast.sources.tables import read_table

SCALE = 256  # integer steps per unit of a component
K = 5
QUERY_STEP = 50  # vectors whose id is divisible by this are queries
BLOCK = 16_384  # queries of one pass, about
SEGMENTS = (1, 8, 32)  # segments of a vector, from coarse to fine
_QUERIES = 2_048  # queries and vectors whose bounds are computed at once, at most
_ROWS = 1_024
_NAMELESS = np.iinfo(np.int64).max  # stands for a null id, which comes last among equal scores


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, times the root of their lengths.

    The product of two rows of this is the largest inner product that vectors with these segments can have.
    """
    width = rows.shape[1]
    starts = np.unique(np.arange(min(segments, width)) * width // min(segments, width))
    sizes = np.diff([*starts, width])
    means = np.add.reduceat(rows, starts, axis=1) / sizes
    squares = np.add.reduceat((rows - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.concatenate([means * np.sqrt(sizes), np.sqrt(squares)], axis=1)


class Best:
    """The k best (score, id) found so far for each query of a block, all vectors of one length."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.levels = [segment_statistics(rows, s) for s in SEGMENTS]
        self.least = np.full(len(ids), -np.inf)  # k-th best score
        self.found = np.zeros((0, 3), np.int64)  # query, score, id
        self.seen = 0

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compare with more vectors; steps grow, so few pairs are compared before there are scores to beat."""
        at = 0
        while at < len(ids):
            end = at + min(_ROWS, max(4 * self.k, self.seen))
            levels = [segment_statistics(rows[at:end], s) for s in SEGMENTS]
            for first in range(0, len(self.ids), _QUERIES):
                self._compare(slice(first, first + _QUERIES), ids[at:end], rows[at:end], levels)
            self.seen += end - at
            at = end

    def _compare(self, part: slice, ids: np.ndarray, rows: np.ndarray, levels: list[np.ndarray]) -> None:
        least = self.least[part]
        open_ = self.ids[part, None] != ids
        for own, other in zip(self.levels, levels):
            bound = own[part] @ other.T
            open_ &= bound * (1 + 1e-9) + 1e-6 >= least[:, None]
            if not open_.any():
                return
        query, row = np.nonzero(open_)
        score = np.empty(len(query), np.int64)
        for at in range(0, len(query), 1 << 16):
            some = slice(at, at + (1 << 16))
            score[some] = np.einsum("ij,ij->i", self.rows[part][query[some]], rows[row[some]])
        good = score >= least[query]
        new = np.stack([query[good] + part.start, score[good], ids[row[good]]], axis=1)
        if len(new):
            self._keep(new)

    def _keep(self, new: np.ndarray) -> None:
        changed = np.zeros(len(self.ids), bool)
        changed[new[:, 0]] = True
        old = changed[self.found[:, 0]]
        rows = np.concatenate([self.found[old], new])
        rows = rows[np.lexsort([rows[:, 2], -rows[:, 1], rows[:, 0]])]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]
        self.found = np.concatenate([self.found[~old], rows[place < self.k]])


def _search(queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], k: int):
    """A task's k best vectors for each query; ``queries`` has (number, id, vector) arrays by vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {width: Best(ids, rows, k) for width, (_, ids, rows) in queries.value.items()}
        for batch in batches:
            widths = np.diff(batch["steps"].offsets.to_numpy())
            for width in set(widths.tolist()) & best.keys():
                some = batch.filter(pa.array(widths == width))
                rows = V.matrix(some["steps"])
                V.require_range(rows)
                best[width].add(some["vec_id"].to_numpy(), rows)
        for width, found in best.items():
            number, ids = queries.value[width][:2]
            query, score, vector = found.found.T
            yield pa.RecordBatch.from_arrays(list(map(pa.array, [number[query], ids[query], vector, score])), ["number", "query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the largest inner products with each query.

    Both tables have ``vec_id`` and ``embedding``.  Components count in steps of 1 / ``SCALE``, so
    scores are exact integers; equal ones are ranked by ``vec_id``, a null one last.  Vectors with the query's own
    id are left out.  Null and empty vectors and those with a component that isn't a finite number take no
    part; vectors are compared only with queries of their length.  A repeated vector is
    found as often as it occurs; a repeated query is answered once.  With
    fewer than ``k`` other vectors, all are returned.  Scores that don't fit 64 bits raise an error.
    """
    spark = vectors.sparkSession
    ready = lambda table: table.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(int(_NAMELESS))).alias("vec_id"), V.scaled(F.col("embedding"), SCALE).alias("steps")
    ).where(F.size("steps") > 0)
    path = scratch_path(spark, "queries")
    distinct = ready(queries).distinct()
    blocks = -(-distinct.count() // block)
    distinct.withColumn("block", F.pmod(F.xxhash64("vec_id", "steps"), F.lit(max(1, blocks)))).write.partitionBy("block").parquet(path)
    answers = scratch_path(spark, "answers")
    empty = spark.createDataFrame([], "number int, query_id long, vec_id long, score long")
    for number in range(blocks):
        rows = spark.read.parquet(path).where(F.col("block") == number).select("vec_id", "steps").toArrow()
        ids, lengths = rows["vec_id"].to_numpy(), np.array([len(s) for s in rows["steps"]])
        by_length = {}
        for width in set(lengths.tolist()):
            some = np.flatnonzero(lengths == width)
            by_length[width] = some.astype(np.int32), ids[some], V.matrix(rows["steps"].take(some).combine_chunks())
            V.require_range(by_length[width][2])
        shared = spark.sparkContext.broadcast(by_length)
        found = ready(vectors).mapInArrow(_search(shared, k), empty.schema)
        order = Window.partitionBy("number", "query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(answers)
    found = spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(answers) if blocks else empty.select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    named = lambda name: F.when(F.col(name) != int(_NAMELESS), F.col(name)).alias(name)
    return found.select(named("query_id"), "rank", named("vec_id"), "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each embedding vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
