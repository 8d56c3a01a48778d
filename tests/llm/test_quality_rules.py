"""Quality rules: base counts against a direct version, and which documents are trusted."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessioncast.llm import quality_rules, words


def direct(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by their definitions."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def check(rows, texts):
    for r in rows:
        counts = direct(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_documents(spark, data_dir, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    rows = quality_rules.quality_rules(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) >= len(texts)
    check(rows, texts)
    assert 0.5 < sum(r.kept for r in rows) / len(rows) < 1


def test_odd_documents(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    trusted = spark.createDataFrame([(4,), (5,), (99,)], "doc_id long")
    for known in (trusted, trusted.where("false")):
        found = quality_rules.apply_rules(odd_docs, known)
        assert found.count() == odd_docs.count()
        check(found.where("doc_id IS NOT NULL").select("doc_id", "rules.*").collect(), texts)
    assert quality_rules.apply_rules(odd_docs.where("false"), trusted).collect() == []


def test_all_good_documents_are_trusted(spark):
    # Labels made up for the test.
    labels = spark.range(90_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    wanted = labels.where(~words.held_out(F.col("doc_id"))).count()
    assert quality_rules.trusted_documents(labels).count() == wanted > 60_000


def test_sieve_loses_no_document(spark):
    docs, wanted = spark.range(50_000).withColumnRenamed("id", "doc_id"), spark.range(0, 50_000, 7).withColumnRenamed("id", "doc_id")
    passed = words.sieved(docs, wanted)
    assert passed.join(wanted, "doc_id").count() == wanted.count()
    assert passed.count() < 1.01 * wanted.count()
