"""Removed passages against a direct comparison of all windows."""

import numpy as np
import pytest

from sessioncast.llm import substring_dedup


def direct(docs, window):
    """(n_words, n_removed, kept) per row, from a table of every window's smallest id."""
    known = {}
    last = 1 << 63
    for i, text in docs:
        words = (text or "").encode().split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            known[key] = min(known.get(key, last), last if i is None else i)
    rows = []
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            if known[tuple(words[k : k + window])] < (last if i is None else i):
                gone.update(range(k, k + window))
        rows.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(rows, key=str)


def made_up_docs(window):
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{x}" for x in random.integers(0, 400, n))
    shared = [text(n) for n in (window, window - 1, 3 * window, window + 7)]
    docs = [(100, None), (99, ""), (98, " \n\t"), (None, shared[2]), (None, shared[2]), (97, "x " * 3 * window), (96, "x " * 2 * window)]
    for i in range(60):
        docs.append((i, " ".join([text(int(random.integers(0, 90))), shared[i % 4], text(20), shared[int(random.integers(4))]])))
    docs += [(200 + i, shared[2]) for i in range(40)] + [(7, docs[20][1]), (7, "another text under the same id"), docs[30], docs[30]]
    return docs


@pytest.mark.parametrize("window", [50, 12])
def test_against_direct_comparison(spark, window):
    docs = made_up_docs(window)
    frame = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, dedup string").repartition(5)
    rows = substring_dedup.remove_repeats(frame, window).select("doc_id", "dedup.*").collect()
    assert sorted(map(tuple, rows), key=str) == direct(docs, window)


def test_node_cut_by_many_slices(spark):
    # One passage in all documents: its nodes reach over slices of a few rows each.
    docs = [(i, " ".join(f"p{k}" for k in range(60)) + f" own{i}") for i in range(300)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        frame = spark.createDataFrame(docs, "doc_id long, text string")
        rows = substring_dedup.remove_repeats(frame).select("doc_id", "dedup.*").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, rows), key=str) == direct(docs, 50)


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
