"""Quality rules: repetition counts, and how much a text resembles trusted text.

Two multinomial models count hashed n-grams (single letters to triples of
bytes within words): one over trusted documents, one over the whole raw
corpus.  The mean log-likelihood ratio per n-gram doesn't depend on a text's
length.  Every document at or above a fixed threshold passes; there is no
random draw, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import words as W
from sessioncast.sources.tables import read_table

THRESHOLD = -0.15  # least mean log-likelihood ratio of a kept document
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
BITS = 16  # n-grams are hashed into 2**BITS buckets
_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
_MIXERS = np.random.default_rng(11).integers(1, 1 << 62, REPEAT_WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(hashes: np.ndarray) -> int:
    """Words covered by a window of five words that occurs at least twice in the text."""
    n = len(hashes) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k, odd in enumerate(_MIXERS):
        windows = (windows ^ (windows >> np.uint64(29))) * odd + hashes[k : k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int32)
    edges[:n] += twice
    edges[REPEAT_WINDOW : REPEAT_WINDOW + n] -= twice
    return int((np.cumsum(edges) > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows) of a text."""
    text = text or ""
    hashes = W.word_hashes(W.encoded(text).split())
    characters = len(text) - sum(map(text.count, _SPACE))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(hashes), characters, symbols, len(lines) - len(set(lines)), repeated_words(hashes)


def _buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets of the n-grams that end at each byte, start of each piece, text number of each piece)."""
    for data, starts, owners in W.blocks(texts):
        yield W.bucket_of(W.word_grams(data, 3), BITS), starts, owners


def gram_counts(texts: DataFrame, name: str) -> np.ndarray:
    """How often each n-gram bucket occurs in ``text``, over all rows; ``name`` tells what is counted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for buckets, _, _ in _buckets(batch["text"].tolist()):
                counts += np.bincount(buckets, minlength=1 << BITS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, name: counts[used]})

    counts = texts.select("text").mapInPandas(count, f"bucket int, {name} long").groupBy("bucket")
    found = counts.agg(F.sum(name).alias(name)).toPandas()
    out = np.zeros(1 << BITS)
    out[found["bucket"]] = found[name]
    return out


def target_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio, trusted over raw, of each n-gram bucket; all zero if there is no trusted text.

    The counts cover every document.  What reaches the caller is one row per
    bucket, whatever the size of the corpus.  Only texts whose ids pass a sieve of the trusted ids are
    moved to be joined with them.
    """
    likely = W.sieved(docs.select("doc_id", "text"), trusted)
    target = gram_counts(likely.join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi"), "trusted")
    if not target.any():
        return np.zeros(1 << BITS, np.float32)
    raw = gram_counts(docs, "raw") + 1
    target += 1
    ratios = np.log(target / target.sum()) - np.log(raw / raw.sum())
    ratios[W.bucket_of(np.zeros(1, np.uint64), BITS)] = 0  # white space
    return ratios.astype(np.float32)


def apply_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add a struct ``rules`` with the counts of each document, its mean ratio and the verdicts.

    ``trusted`` lists trusted documents by ``doc_id``: distinct and not null,
    however many.  A null text has no words and fails the word minimum.
    A column named rules is replaced; other columns stay.
    """
    W.small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(target_ratios(docs, trusted))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        listed = texts.tolist()
        total, size = np.zeros(len(listed)), np.zeros(len(listed))
        for buckets, starts, owners in _buckets(listed):
            total += np.bincount(owners, np.add.reduceat(shared.value[buckets], starts, dtype=float), len(listed))
            size += np.bincount(owners, np.diff([*starts, len(buckets)]), len(listed))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return pd.DataFrame([base_counts(t) for t in listed], columns=names).assign(ratio=total / np.maximum(size, 1))

    measured = docs.withColumn("rules", measure("text"))
    rule = F.col("rules")
    failed = (rule.n_words < MIN_WORDS) | (100 * rule.n_repeat_words > MAX_REPEATED_PERCENT * rule.n_words)
    rule = rule.withField("base_failed", failed).withField("kept", ~failed & (rule.ratio >= THRESHOLD))
    return measured.withColumn("rules", rule)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """(doc_id, label) of all documents labelled as good, except held-out ones."""
    return W.training_labels(labels, "quality").where("label = 1")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of every document; documents labelled as good are the trusted text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_rules(docs, trusted_documents(read_table(spark, folder, "labels"))).select("doc_id", "rules.*")
