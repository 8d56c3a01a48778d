"""Helpers shared by the text operators: words, byte n-grams, hashes and label joins.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` gives on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier: spreads n-gram codes over hash buckets
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


SIEVE_BITS = 26  # an 8 MB table
TEXTS_PER_BATCH = 1_000  # texts that a Python worker gets at once, unless the session allows fewer


def small_batches(frame: DataFrame) -> None:
    """Let the session pass rows to Python in small batches, as texts are long and workers share an executor's memory."""
    conf = frame.sparkSession.conf
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, TEXTS_PER_BATCH)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is the empty text."""
    return text.encode("utf-8") if text else b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def bucket_of(codes: np.ndarray, bits: int) -> np.ndarray:
    """Hash bucket in [0, 2**bits) of each 64-bit code."""
    return ((codes * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


def blocks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts into byte arrays of about ``size`` bytes, splitting long texts between words.

    Yields (bytes, start of each piece, text number of each piece).  Every piece
    ends with a space, so n-grams never run from one text into the next, and
    memory stays bounded however long a single text is.
    """
    parts: list[bytes] = []
    owners: list[int] = []
    held = 0
    for number, text in enumerate(texts):
        data = encoded(text)
        at = 0
        while at < len(data) or at == 0:
            end = min(len(data), at + size)
            if end < len(data):
                cut = data.rfind(b" ", at + 1, end)
                end = cut if cut > at else end
            parts.append(data[at:end] + b" ")
            owners.append(number)
            held += end - at + 1
            at = max(end, 1)
            if held >= size:
                yield _block(parts, owners)
                parts, owners, held = [], [], 0
    if parts:
        yield _block(parts, owners)


def _block(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return np.frombuffer(b"".join(parts), np.uint8), starts, np.array(owners)


def word_grams(data: np.ndarray, n: int) -> np.ndarray:
    """One code per byte: the byte and up to n - 1 bytes before it in the same word (n at most 8).

    The byte itself is the lowest byte of the code, so ``code >> 8`` is its
    history.  White space has code 0.
    """
    space = _SPACE[data]
    at = np.arange(len(data), dtype=np.int32)
    depth = at - np.maximum.accumulate(np.where(space, at, np.int32(-1)))
    codes = data.astype(np.uint64)
    for k in range(1, n):
        codes[k:] |= np.where(depth[k:] > k, data[:-k], np.uint8(0)).astype(np.uint64) << np.uint64(8 * k)
    codes[space] = 0
    return codes


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for measuring accuracy: ``crc32(doc_id)`` leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str, limit: int | None = None) -> DataFrame:
    """(doc_id, label) of documents that may be learned from, never held-out ones; at most ``limit`` if given.

    The rows are those with the smallest hashes, so the sample is the same on
    every run.  Labels other than 0 and 1 are ignored; a document labelled
    twice counts as 1 if any label is 1.  A limit makes the result safe to broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    return known if limit is None else known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def labelled(docs: DataFrame, sample: DataFrame, how: str = "inner") -> DataFrame:
    """(text, label) of documents joined with a bounded label sample."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", how).select("text", "label")


def sieved(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` may be in ``wanted``: all that are, and few others while ``wanted`` has under some ten million rows.

    Ids are looked up in a table of ``2**SIEVE_BITS`` bits, whatever the size of the inputs.
    """
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - SIEVE_BITS + 6)
    bit = F.expr("shiftleft(1L, CAST(xxhash64(doc_id) & 63 AS INT))")
    rows = wanted.select(cell.alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    table[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def possible(cells: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array((shared.value[cells.to_numpy()] & bits.to_numpy()) != 0)

    return docs.where(possible(cell, bit))
