"""Near-duplicate groups by SimHash fingerprints.

A text's 64-bit fingerprint is the majority vote, bit by bit, of the hashes of
its word shingles.  Texts link if their fingerprints differ in at most
``RADIUS`` bits, and a group is everything reachable over links.

Comparison is exact.  Equal fingerprints are merged first.  Fingerprints
within the radius agree in at least one of ``RADIUS + 1`` bit ranges, so those
that share a range meet in a group, where tiles of them are compared with
exclusive-or and bit counts.  Tile pairs whose bit counts differ by more than
the radius can't hold a link and are skipped.  A group too large for one task
is cut by bit count and hash into tiles, and each pair of tiles is compared in
a task of its own.  A task returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.components import connected_components
from sessioncast.llm.words import encoded, small_batches
from sessioncast.session import materialize
from sessioncast.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 4096  # fingerprints compared in one task, at most twice as many
_STEP = 512  # rows of a comparison matrix
_VOTES = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text; texts without words have fingerprint 0."""
    words = encoded(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTES):
        part = np.ascontiguousarray(hashes[at : at + _VOTES], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every whole text, the fingerprint as a signed 64-bit number."""

    small_batches(docs)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of("text").alias("fingerprint"))


def link_forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that connect what is connected within ``radius`` bits, without cycles."""
    bits = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(bits, kind="stable")
    prints, bits = prints[order], bits[order]
    linked = np.zeros(len(prints), bool)
    for at in range(0, len(prints), _STEP):
        tile = prints[at : at + _STEP]
        end = np.searchsorted(bits, bits[at : at + _STEP][-1] + radius, "right")
        for to in range(at, end, _STEP):
            other = prints[to : min(to + _STEP, end)]
            near = np.bitwise_count(tile[:, None] ^ other) <= radius
            if to == at:
                np.fill_diagonal(near, False)
            linked[at : at + _STEP] |= near.any(axis=1)
            linked[to : to + len(other)] |= near.any(axis=0)
    left = np.flatnonzero(linked)
    parents, children = [np.zeros(0, int)], [np.zeros(0, int)]
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            step, front = front[:_STEP], front[_STEP:]
            low, high = np.searchsorted(bits[left], [bits[step].min() - radius, bits[step].max() + radius + 1])
            near = np.bitwise_count(prints[step][:, None] ^ prints[left[low:high]]) <= radius
            hit = near.any(axis=0)
            found = left[low:high][hit]
            parents.append(step[near[:, hit].argmax(axis=0)] if len(found) else found)
            children.append(found)
            front = np.concatenate([front, found])
            left = np.delete(left, low + np.flatnonzero(hit))
    return order[np.concatenate(parents)], order[np.concatenate(children)]


def _links(radius: int):
    """Links within each group; rows come sorted by group, and a group may span batches."""

    def forest(ids: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        a, b = link_forest(prints.view(np.uint64), radius)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            keys, ids, prints = (rows[c].to_numpy() for c in ("tile", "first_id", "fingerprint"))
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            found = [forest(ids[i:j], prints[i:j]) for i, j in zip([0, *cuts], cuts) if j - i > 1]
            if found:
                yield pd.concat(found)
            held = rows.iloc[cuts[-1] if len(cuts) else 0 :]
        if held is not None and len(held) > 1:
            yield forest(held["first_id"].to_numpy(), held["fingerprint"].to_numpy())

    return run


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all of ``prints(fingerprint, first_id)`` within ``radius`` bits of each other."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    ranges = [
        F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("fingerprint", int(a)).bitwiseAND((1 << int(b - a)) - 1).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    rows = prints.select("*", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*ranges)).alias("group"))
    sizes = rows.groupBy("group", "ones").agg(F.count("*").alias("size"))
    large = sizes.groupBy("group").agg(F.sum("size").alias("size")).where(F.col("size") > tile).select("group")
    large = materialize(large)
    whole = rows.join(large, "group", "left_anti").withColumn("tile", F.xxhash64("group"))
    # Tiles of the large groups: one or more for each number of set bits.
    parts = sizes.join(large, "group").select("group", "ones", F.ceil(F.col("size") / tile).cast("int").alias("parts"))
    tiles = parts.select("group", "ones", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    one, two = (tiles.select("group", *[F.col(c).alias(f"{c}_{i}") for c in ("ones", "part")]) for i in (1, 2))
    near = one.join(two, "group").where(f"abs(ones_1 - ones_2) <= {radius} and (ones_1, part_1) <= (ones_2, part_2)")
    near = near.withColumn("tile", F.xxhash64("group", "ones_1", "part_1", "ones_2", "part_2"))
    ends = F.array_distinct(F.array(*[F.struct(F.col(f"ones_{i}").alias("ones"), F.col(f"part_{i}").alias("part")) for i in (1, 2)]))
    visits = near.select("group", "tile", F.explode(ends).alias("end")).select("group", "tile", "end.*")
    cut = rows.join(parts, ["group", "ones"]).withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    cut = cut.join(visits, ["group", "ones", "part"])
    columns = ["tile", "first_id", "fingerprint"]
    met = whole.select(*columns).unionByName(cut.select(*columns))
    return met.repartition("tile").sortWithinPartitions("tile").mapInPandas(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) of every document; the component is named by its smallest doc_id.

    Null and empty texts have fingerprint 0 and link like any other.  Rows
    with a null doc_id stay; they only name a component if no row has an id.
    """
    prints = materialize(fingerprints(docs, shingle))
    kinds = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("first_id")))
    groups = connected_components(near_links(kinds.where("first_id is not null"), radius))
    named = kinds.join(groups, kinds["first_id"] == groups["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one that names it, once.

    If its id stands for several texts of the group, one of them stays.  Among
    documents without an id, only texts of equal fingerprints form a group.
    """
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    named = near_duplicates(docs).where("doc_id <=> component_id").groupBy("component_id", nameless.alias("nameless"))
    # A null id can't be joined on, so it gets a number that its text hash tells from a real one.
    key = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(-1)).alias("__id")
    kept = named.agg(F.min("text_hash").alias("__text")).select(key("component_id"), "__text")
    keyed = docs.select("*", key("doc_id"), F.xxhash64("text").alias("__text"))
    return keyed.join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
