"""Leaked benchmark items planted in made-up documents."""

import numpy as np
import pytest

from sessioncast.llm import decontamination as leaks

RANDOM = np.random.default_rng(2)


def text(n):
    return [f"{'abcdefgh'[int(x) % 8]}{x}" for x in RANDOM.zipf(1.1, n) % 5000]


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up items of many lengths; more than one latent space holds.
    items = {i: text(int(RANDOM.integers(12, 70))) for i in range(200)} | {900: text(700)}
    docs, expected = [], set()
    for i in range(300):
        words = text(int(RANDOM.integers(0, 400)))
        if i % 3 == 0:
            item = i % 200
            at = int(RANDOM.integers(0, len(words) + 1))
            words[at:at] = [w.upper() + "," * (k % 2) for k, w in enumerate(items[item])]
            expected.add((i, item))
        docs.append((i, " ".join(words)))
    docs += [(1000, " ".join(text(50) + items[900][200:500] + text(20))), (1001, None), (1002, ""), (1003, "?!"), (None, " ".join(items[5]))]
    expected |= {(1000, 900), (None, 5)}
    rows = [(i, " ".join(w)) for i, w in items.items()] + [(5, " ".join(items[5])), (901, None), (902, " "), (None, "x y z")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS leaks"),
        spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "3 AS doc_id"),
        expected,
    )


@pytest.mark.parametrize("spaces_per_pass", [8, 1])
def test_planted_copies(tables, monkeypatch, spaces_per_pass):
    monkeypatch.setattr(leaks, "SPACES_PER_PASS", spaces_per_pass)
    docs, benchmark, expected = tables
    marked = leaks.mark_leaks(docs, benchmark).select("doc_id", "leaks").collect()
    assert len(marked) == 305
    assert {(row.doc_id, leak.item_id) for row in marked for leak in row.leaks} == expected


def test_paraphrase_needs_the_answer(spark):
    question = "Which river flows past the old harbour town of Brenholt before it meets the northern sea. The Aldermoor"
    changed = "which broad river runs by the harbour town called Brenholt before it joins the cold northern sea"
    docs = [(1, f"Tell me {changed}? It is the Aldermoor, I think."), (2, f"Tell me {changed}? Nobody knows."), (3, "The old town by the sea")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = leaks.mark_leaks(frame, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert [(r.doc_id, [leak.kind for leak in r.leaks]) for r in found.orderBy("doc_id").collect()] == [(1, ["paraphrase"]), (2, []), (3, [])]


def test_common_words_scattered_over_a_text_are_no_copy(spark):
    items = [(1, "What is the name of the first one?"), (2, "It is one of the most important things in the world.")]
    scattered = (
        "What we saw there is hard to tell. The old man gave his name to the captain of the ship, and he said that the long road was his "
        "first and that no one else knew it. It is in the end one of many that the people tell, and most of it is important to all things in the wide world."
    )
    quoted = "He looked up and asked: what is the name of the very first one? Nobody knew."
    docs = spark.createDataFrame([(1, scattered), (2, quoted), (3, scattered * 20), (4, items[1][1] + scattered)], "doc_id long, text string")
    found = leaks.mark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in found} == {1: [], 2: [1], 3: [], 4: [2]}


def test_common_words_against_a_table():
    for _ in range(50):
        a, b = (RANDOM.integers(0, 6, int(RANDOM.integers(0, 30))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert leaks.common_words(a, b) == table[-1, -1]


def test_latent_space_keeps_every_passage():
    matrix = RANDOM.standard_normal((150, 900)).astype(np.float32)
    basis = leaks.latent_basis(matrix)
    assert np.allclose(basis.T @ basis, np.eye(basis.shape[1]), atol=1e-3)
    assert (((matrix @ basis) ** 2).sum(axis=1) >= 0.8 * (matrix**2).sum(axis=1)).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.mark_leaks(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert [r.leaks for r in leaks.mark_leaks(some, none).collect()] == [[]]


def test_item_quoted_in_a_third_of_many_short_documents(spark):
    # Made-up words; every document around the quote has words of its own.
    item = [f"quoted{i}" for i in range(39)]
    docs = [(i, " ".join([f"w{i}x{k}" for k in range(30)] + item * (i % 3 == 0) + [f"v{i}x{k}" for k in range(30)])) for i in range(1500)]
    docs += [(i, " ".join(item)) for i in range(3000, 3500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = leaks.mark_leaks(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).where("size(leaks) > 0")
    assert {r.doc_id for r in found.collect()} == {i for i, _ in docs if i >= 3000 or i % 3 == 0}


def test_every_term_has_weight(spark):
    docs = spark.createDataFrame([("a b",)] * 50 + [("a c",), (None,)], "text string")
    weights = leaks.term_weights(docs)
    a, b, c = weights[leaks.W.bucket_of(leaks.plain_words("a b c"), leaks.COUNT_BITS)]
    assert 0 < a < b == c


def test_quotes_from_anywhere_in_a_long_item(spark):
    item = [f"long{i}" for i in range(700)]  # made-up words
    quotes = [(start, length) for length in (60, 100, 200) for start in range(0, 701 - length, 25)]
    docs = [(n, " ".join(text(80) + item[start : start + length] + text(80))) for n, (start, length) in enumerate([*quotes, (300, 20)])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    marked = leaks.mark_leaks(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in marked.where("size(leaks) > 0").collect()} == set(range(len(quotes)))
