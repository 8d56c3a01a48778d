"""Document quality from naive Bayes support vectors.

Features are indicators, hashed into a fixed number of buckets: whether an
n-gram of one to three bytes occurs in a text, and whether a word is repeated
2, 3, ... times in a row (an n-gram of equal words, whatever the word).  Each indicator is scaled by its
log-count ratio between good and bad labelled documents, and a linear
classifier with hinge loss is fitted on the scaled, length-normalised features
by dual coordinate descent.  A logistic function of the margin is the score.

The classifier is fitted on a bounded sample of labelled documents
(``LABEL_LIMIT``); every document is scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import words as W
from sessioncast.llm.toxicity import fit_logistic
from sessioncast.sources.tables import read_table

LABEL_LIMIT = 6_000  # labelled documents the classifier is fitted on
THRESHOLD = 0.7
BITS = 17  # n-grams are hashed into 2**BITS buckets
_SPAN = 1 << 16  # bytes whose n-grams are marked at once
_LONGEST_RUN = 8  # repetitions in a row that have an indicator of their own
_DAMPING = 200  # added to the number of features, so that short texts aren't judged by a few of them


def indicators(text: str | None) -> np.ndarray:
    """Sorted buckets of the byte n-grams and word repetitions that occur in a text."""
    whole = W.encoded(text)
    data = np.frombuffer(whole, np.uint8)
    marked = np.zeros(1 << BITS, bool)
    for at in range(0, len(data), _SPAN):
        part = data[at : at + _SPAN + 2].astype(np.uint64)
        pairs = part[:-1] | (part[1:] << np.uint64(8))
        triples = pairs[:-1] | (part[2:] << np.uint64(16))
        for length, codes in enumerate((part, pairs, triples), 1):
            marked[W.bucket_of(codes | np.uint64(length << 24), BITS)] = True
    hashes = W.word_hashes(whole.split())
    runs = np.diff(np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])))
    longest = min(int(runs.max(initial=0)), _LONGEST_RUN)
    marked[W.bucket_of(np.arange(2, longest + 1, dtype=np.uint64) | np.uint64(4 << 24), BITS)] = True
    return np.flatnonzero(marked).astype(np.int32)


def norm(found: np.ndarray) -> float:
    """What a text's features are divided by, so that long texts don't outweigh short ones."""
    return float(np.sqrt(len(found) + _DAMPING))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each bucket's share in good and in bad documents."""
    shares = []
    for kind in (good, ~good):
        chosen = [f for f, k in zip(features, kind) if k]
        counts = np.bincount(np.concatenate(chosen) if chosen else np.zeros(0, int), minlength=1 << BITS) + smoothing
        shares.append(np.log(counts / (len(chosen) + 2 * smoothing)))
    return shares[0] - shares[1]


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, cost: np.ndarray, epochs: int = 20) -> np.ndarray:
    """Linear hinge-loss weights by dual coordinate descent; rows are (buckets, values), y is +1 or -1."""
    weights, dual = np.zeros(1 << BITS), np.zeros(len(rows))
    squares = np.array([float(v @ v) for _, v in rows])
    random = np.random.default_rng(7)
    for _ in range(epochs):
        largest = 0.0
        for i in random.permutation(len(rows)):
            at, value = rows[i]
            if squares[i] == 0:
                continue
            gradient = y[i] * (weights[at] @ value) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), cost[i])
            if new != dual[i]:
                largest = max(largest, abs(new - dual[i]))
                weights[at] += (new - dual[i]) * y[i] * value
                dual[i] = new
        if largest < 1e-3:
            break
    return weights


def fit_quality(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weight per bucket, logistic weights of margin and constant) from the buckets of labelled texts."""
    good = labels == 1
    if good.all() or not good.any():
        return np.zeros(1 << BITS), np.array([0.0, 30.0 if good.any() else -30.0])
    ratios = log_count_ratios(features, good)
    rows = [(f, ratios[f] / norm(f)) for f in features]
    cost = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    weights = fit_hinge(rows, np.where(good, 1.0, -1.0), cost) * ratios
    margins = np.array([weights[f].sum() / norm(f) for f in features])
    return weights, fit_logistic(np.stack([margins, np.ones(len(margins))], axis=1), labels.astype(float), 1.0)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``THRESHOLD`` on) to every document.

    Null and empty texts have no features and get the score of a margin of
    zero.  With labels of one kind every score is near that label; without
    labels it is near 0.  Columns named score or predicted are replaced.
    """
    W.small_batches(docs)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(indicators)

    sample = W.labelled(docs, W.training_labels(labels, "quality", LABEL_LIMIT))
    sample = sample.select("label", features(F.coalesce("text", F.lit(""))).alias("features")).toPandas()
    weights, curve = fit_quality([np.array(f, np.int32) for f in sample["features"]], sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = []
        for text in texts:
            found = indicators(text)
            margins.append(shared.value[found].sum() / norm(found))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins) * curve[0] + curve[1], -30, 30))))

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", W.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
