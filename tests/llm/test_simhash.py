"""SimHash groups against a direct comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from sessioncast.llm import simhash
from sessioncast.llm.components import connected_components


def direct_fingerprint(text):
    words = (text or "").encode().lower().decode().split()  # lower-cases A to Z only
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, radius):
    """Smallest id reachable from each id over links of at most ``radius`` bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints():
    for text in [None, "", "one", "A b\tC", "the quick brown fox jumps over the lazy dog", "x " * 200, "é ö\x0bü Ä"]:
        assert simhash.fingerprint(text) == direct_fingerprint(text)


@pytest.mark.parametrize("tile", [8, 4096])
def test_links_are_complete(spark, tile):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = set()
    for p in base:
        for _ in range(14):  # chains of near fingerprints
            for bit in random.choice(64, 3, replace=False):
                p ^= np.uint64(1 << int(bit))
            prints.add(int(p))
    prints = dict(enumerate(sorted(prints)))
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in prints.items()]
    frame = spark.createDataFrame(rows, "fingerprint long, first_id long")
    links = simhash.near_links(frame, 4, tile)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == direct_groups(prints, 4)


def test_whole_operator(spark):
    long = "some words that make a longer text about nothing at all " * 30
    texts = [None, "", " \n", "a b c", "A B C", long, long + "end", "other text entirely here now", long]
    docs = spark.createDataFrame([(i + 5, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 5: direct_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == direct_groups(prints, 4)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_first_of_each_group(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (2, "A b c d"), (3, "something else altogether here"), (None, "a b c d"), (None, "alone"), (None, "alone"), (None, None), (9, "")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, component_id int, text_hash int")
    kept = sorted([(r.doc_id, r.text) for r in simhash.first_of_each_group(docs).collect()], key=str)
    assert kept == [(2, "A b c d"), (3, "something else altogether here"), (9, ""), (None, "alone")]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3}
