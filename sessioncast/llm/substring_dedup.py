"""Removal of long passages that an earlier document already has.

A passage repeats if ``WINDOW`` consecutive words of a document also stand in a
document with a smaller id.  Once the windows of all texts are sorted, equal ones stand next to
each other, with their documents.  No suffix tree is built, as windows of this one length decide:

1. A sieve finds windows that may repeat.  Each window is known by the least
   hash among its ``ANCHOR``-word parts, so equal windows have equal anchors,
   and only windows whose anchor occurs in two documents stay.  A bit table of
   fixed size carries the anchors; a clash of bits lets more windows through.
2. The windows are sorted by their first words, then by all, and cut into slices that fit
   in memory.  Where many windows share a prefix, a cut falls at a longer one,
   down to the document, so no passage is too frequent for one task.
3. Each slice is read in order, with the smallest document of each run of equal windows;
   a run that spans slices is settled afterwards.

Prefixes are compared by 64-bit hashes of two lengths, which together tell any
two sequences apart for all practical purposes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import words as W
from sessioncast.session import discard, scratch_path
from sessioncast.sources.tables import read_table

WINDOW = 50
ANCHOR = 20
PREFIX = 10
FILTER_BITS = 27  # the sieve's table has 2**FILTER_BITS bits (16 MB)
_HELD = 1 << 18  # words handled at once
_BASE = 0x9E3779B97F4A7C15
_NO_ID = (1 << 63) - 1  # documents without an id come last


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.ones(n, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


class _Roller:
    """Hashes of every run of n words, from hashes of words."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def sums(self, hashes: np.ndarray) -> np.ndarray:
        if len(hashes) >= len(self.up):
            size = max(_HELD, len(hashes)) * 5 // 4 + 1
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.up[: len(hashes)], dtype=np.uint64)])

    def runs(self, sums: np.ndarray, n: int) -> np.ndarray:
        found = (sums[n:] - sums[:-n]) * self.down[: len(sums) - n]
        return (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:])


def _windows(texts: list[str | None], window: int) -> Iterator[tuple]:
    """(text numbers, starts, prefix, node, anchor) of every window, for a bounded number of words at a time."""
    roller = _Roller()
    anchor, prefix = min(ANCHOR, window), min(PREFIX, window)

    def of(numbers: list[int], held: list[np.ndarray]) -> tuple:
        sizes = np.array([len(h) for h in held])
        sums = roller.sums(np.concatenate(held))
        anchors = _least(roller.runs(sums, anchor), window - anchor + 1)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(len(first)) - first
        whole = np.flatnonzero(at + window <= np.repeat(sizes, sizes))
        nodes = roller.runs(sums, window)[whole]
        return np.repeat(numbers, sizes)[whole], at[whole], roller.runs(sums, prefix)[whole], nodes, anchors[whole]

    numbers, held, size = [], [], 0
    for number, text in enumerate(texts):
        hashes = W.word_hashes(W.encoded(text).split())
        if len(hashes) >= window:
            numbers.append(number)
            held.append(hashes)
            size += len(hashes)
        if size >= _HELD:
            yield of(numbers, held)
            numbers, held, size = [], [], 0
    if held:
        yield of(numbers, held)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents by id and, where an id is used for several texts, by a hash of the text."""
    return docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "__copy": F.hash("text")})


def anchor_filter(docs: DataFrame, window: int) -> np.ndarray:
    """Bit table of the anchors that two or more documents have; its size doesn't depend on the input."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["__id"].to_numpy()
            for numbers, _, _, _, found in _windows(batch["text"].tolist(), window):
                new = np.concatenate([[True], (found[1:] != found[:-1]) | (numbers[1:] != numbers[:-1])])
                yield pd.DataFrame({"anchor": found[new].view(np.int64), "id": ids[numbers[new]]})

    found = docs.select("__id", "text").mapInPandas(anchors, "anchor long, id long")
    found = found.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bits = found.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 AS INT))").alias("bit"))
    rows = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def suffixes(docs: DataFrame, window: int) -> DataFrame:
    """(prefix, node, id, copy, start) of every suffix that passes the sieve."""
    shared = docs.sparkSession.sparkContext.broadcast(anchor_filter(docs, window))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, copies = batch["__id"].to_numpy(), batch["__copy"].to_numpy()
            for numbers, starts, prefix, node, anchor in _windows(batch["text"].tolist(), window):
                place = anchor >> np.uint64(64 - FILTER_BITS)
                hit = (shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0
                numbers = numbers[hit]
                columns = (prefix[hit].view(np.int64), node[hit].view(np.int64), ids[numbers], copies[numbers], starts[hit].astype(np.int32))
                yield pd.DataFrame(dict(zip(("prefix", "node", "id", "copy", "start"), columns)))

    return docs.select("__id", "__copy", "text").mapInPandas(run, "prefix long, node long, id long, copy int, start int")


def _read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leaves with a smaller document under the same node, from one sorted slice.

    The slice's first node may have begun in an earlier slice, so the leaves of
    its smallest document are given as well, with the node.  The last row (start
    -1) names the slice's last node and the smallest document seen under it.
    """
    node, least, first = None, 0, True
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch[["prefix", "node"]].to_numpy(), batch["id"].to_numpy()
        new = np.concatenate([[node is None or tuple(keys[0]) != node], (keys[1:] != keys[:-1]).any(axis=1)])
        if node is None:
            new[0] = False
            least = ids[0]
        heads = np.flatnonzero(new)
        lows = np.concatenate([[least], ids[heads]])
        low = lows[np.cumsum(new)]
        open_until = (heads[0] if len(heads) else len(ids)) if first else 0
        first = first and not len(heads)
        unsettled = (ids == low) & (np.arange(len(ids)) < open_until)
        leaf = (ids > low) | unsettled
        settled = ~unsettled[leaf]
        names = {c: pd.arrays.IntegerArray(batch[c].to_numpy()[leaf], settled) for c in ("prefix", "node")}
        yield batch[leaf].assign(least=low[leaf], **names)
        node, least = tuple(keys[-1]), lows[-1]
    if node is not None:
        yield pd.DataFrame({"prefix": [node[0]], "node": [node[1]], "id": [least], "copy": [0], "start": [-1], "least": [least]})


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(__id, __copy, starts) of documents with windows that a document with a smaller id has as well."""
    spark = docs.sparkSession
    path = scratch_path(spark, "suffixes")
    suffixes(docs, window).write.parquet(f"{path}/all")
    order = ["prefix", "node", "id", "start"]
    slices = spark.read.parquet(f"{path}/all").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "prefix long, node long, id long, copy int, start int, least long"
    slices.mapInPandas(_read_runs, schema).write.parquet(f"{path}/leaves")
    discard(spark, f"{path}/all")
    leaves = spark.read.schema(schema).parquet(f"{path}/leaves")
    # One row per slice: what its last node has seen.
    ends = leaves.where("start < 0").groupBy("prefix", "node").agg(F.min("least").alias("before"))
    cut = leaves.where("start >= 0 AND prefix IS NOT NULL").join(F.broadcast(ends), ["prefix", "node"], "left")
    cut = cut.where("id > least(least, coalesce(before, least))")
    columns = ["id", "copy", "start"]
    found = leaves.where("start >= 0 AND prefix IS NULL").select(*columns).unionByName(cut.select(*columns))
    return found.groupBy(F.col("id").alias("__id"), F.col("copy").alias("__copy")).agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add a struct ``dedup``: n_words, n_removed and ``kept``, the words that stay, joined by spaces.

    A word goes if a window that covers it stands in a document with a smaller
    ``doc_id``; what decides is the text as given, so removing one passage
    doesn't save another.  Null texts have no words.  A null id counts as the
    largest.  Repeated rows and texts under one id don't remove each other.  A
    column named dedup is replaced; other columns stay.
    """
    W.small_batches(docs)
    keyed = _keyed(docs)
    marked = keyed.join(repeated_starts(keyed, window), ["__id", "__copy"], "left")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, starts):
            words = W.encoded(text).split()
            size = len(words)
            if found is not None:
                edges = np.zeros(size + 1, np.int64)
                np.add.at(edges, found, 1)
                np.add.at(edges, found + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((size, size - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return marked.withColumn("dedup", cut("text", "starts")).select(*[c for c in docs.columns if c != "dedup"], "dedup")


def remaining_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a SHA-256 digest of the rest of every document."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "dedup.n_words", "dedup.n_removed", F.sha2(F.col("dedup.kept"), 256).alias("kept_sha256"))
