"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled.

Two models give the probability of each letter of a word after the letters
before it: one learned from toxic documents, one from ordinary ones.  Both
discount their counts and back off to shared counts of the whole corpus, so an
expression too rare to judge gets the same probability from both and says
nothing.  The log-likelihood ratio of each word is summed up per document as
the mean per byte, the strongest word and the mean excess per word, and a
logistic function turns these into a score between 0 and 1.

Every document is counted and scored in full.  Labels come from a bounded
sample (``LABEL_LIMIT``), which also bounds the model that executors receive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessioncast.llm import words as W
from sessioncast.session import discard, scratch_path
from sessioncast.sources.tables import read_table

LABEL_LIMIT = 60_000  # labelled documents the class models are learned from
CALIBRATION_LIMIT = 8_000  # of these, documents the logistic function is fitted on
THRESHOLD = 0.3
ORDER = 7  # letters (bytes) of an n-gram
_TYPES_HELD = 400_000  # distinct words a task counts before it passes counts on
_STRONG = 2.5  # log-likelihood ratio above which a word counts as evidence by itself


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count n-grams over the distinct words of each document, by class and in all."""
    counts = [Counter(), Counter(), Counter()]  # ordinary, toxic, all documents

    def flush() -> pd.DataFrame:
        listed = list(counts[2])
        data = np.frombuffer(b" ".join(listed) + b" ", np.uint8)
        codes = W.word_grams(data, ORDER)
        word = np.repeat(np.arange(len(listed)), np.fromiter(map(len, listed), int, len(listed)) + 1)
        inside = codes > 0
        codes, at = np.unique(codes[inside], return_inverse=True)
        totals = []
        for count in counts:
            weight = np.fromiter((count[w] for w in listed), float, len(listed))
            totals.append(np.bincount(at, weights=weight[word[inside]], minlength=len(codes)).astype(np.int64))
            count.clear()
        return pd.DataFrame({"code": codes.astype(np.int64), "ordinary": totals[0], "toxic": totals[1], "total": totals[2]})

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            distinct = set(W.encoded(text.lower() if text else "").split())
            counts[2].update(distinct)
            if label == label and label is not None:
                counts[int(label)].update(distinct)
            if len(counts[2]) > _TYPES_HELD:
                yield flush()
    if counts[2]:
        yield flush()


def _discounted(count: str) -> tuple:
    """Absolute discounts of 1, 1.5 and 2 for counts of 1, 2 and more: (kept count, freed mass)."""
    c = F.col(count)
    free = F.when(c >= 3, 2.0).when(c == 2, 1.5).when(c == 1, 1.0).otherwise(0.0)
    return c - free, free


def expression_ratios(docs: DataFrame, sample: DataFrame, path: str) -> DataFrame:
    """(code, ratio): log-likelihood ratio, toxic over ordinary, of each n-gram seen in labelled documents.

    The counts are written to ``path``, as several steps read them.
    """
    classes = ("ordinary", "toxic", "total")
    history, known = Window.partitionBy("history"), F.col("ordinary") + F.col("toxic") > 0
    sums = {f"{c}_all": F.sum(c).over(history) for c in classes} | {f"{c}_free": F.sum(_discounted(c)[1]).over(history) for c in classes}
    counts = W.labelled(docs, sample, "left").mapInPandas(_count_grams, "code long, ordinary long, toxic long, total long")
    # Tasks have summed their counts already; one shuffle by history serves both sums. A history has at most 256 next letters.
    counts = counts.withColumn("history", F.shiftright("code", 8)).repartition("history").groupBy("history", "code").agg(*[F.sum(c).alias(c) for c in classes])
    counts.withColumns(sums).select("code", *[F.when(known, F.col(c)).alias(c) for c in (*classes, *sums)]).write.parquet(path)
    grams = docs.sparkSession.read.parquet(path).withColumn("short", F.col("code").bitwiseAND(0xFFFFFFFF))
    # How many longer histories a short n-gram continues: the lowest, shared level.
    short = grams.groupBy("short").agg(F.count("*").alias("kinds"))
    share = F.col("kinds") / F.sum("kinds").over(Window.partitionBy(F.shiftright("short", 8)))
    seen = grams.where(known).join(short.select("short", share.alias("base")), "short")

    def probability(name: str, lower):
        value = (_discounted(name)[0] + F.col(f"{name}_free") * lower) / F.col(f"{name}_all")
        return F.when(F.col(f"{name}_all") > 0, value).otherwise(lower)

    seen = seen.withColumn("shared", probability("total", F.col("base")))
    ratio = F.log(probability("toxic", F.col("shared"))) - F.log(probability("ordinary", F.col("shared")))
    return seen.select("code", ratio.cast("float").alias("ratio"))


class GramTable:
    """Values of known n-gram codes in hash tables that numpy can look up; unknown codes have value 0.

    Only the sorted codes and their values are sent to workers, which build the tables anew.
    """

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        order = np.argsort(codes)
        self.__setstate__((codes[order].astype(np.uint64), values[order].astype(np.float32)))

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.known

    def __setstate__(self, known: tuple[np.ndarray, np.ndarray]) -> None:
        self.known, self.levels = known, []
        codes, values = known
        while len(codes):
            bits = max(8, len(codes).bit_length() + 1)
            slots = self._slots(codes, len(self.levels), bits)
            _, first = np.unique(slots, return_index=True)
            keys, held = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32)
            keys[slots[first]], held[slots[first]] = codes[first], values[first]
            self.levels.append((bits, keys, held))
            rest = np.ones(len(codes), bool)
            rest[first] = False
            codes, values = codes[rest], values[rest]

    def _slots(self, codes: np.ndarray, level: int, bits: int) -> np.ndarray:
        return W.bucket_of(codes ^ np.uint64(level * 0xA5A5A5A5A5A5), bits)

    def lookup(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), np.float32)
        left = np.flatnonzero(codes)
        for level, (bits, keys, values) in enumerate(self.levels):
            slots = self._slots(codes[left], level, bits)
            hit = keys[slots] == codes[left]
            out[left[hit]] = values[slots[hit]]
            left = left[~hit]
        return out


def evidence(texts: list[str | None], table: GramTable) -> np.ndarray:
    """Per text: mean ratio per byte, strongest word, mean excess per word, and a constant."""
    n = len(texts)
    total, size, strongest, excess, count = (np.zeros(n) for _ in range(5))
    for data, starts, owners in W.blocks(t.lower() if t else "" for t in texts):
        codes = W.word_grams(data, ORDER)
        ratios = table.lookup(codes)
        inside = codes > 0
        first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(first):
            continue
        word = np.add.reduceat(ratios, first)
        owner = owners[np.searchsorted(starts, first, "right") - 1]
        np.maximum.at(strongest, owner, word)
        total += np.bincount(owner, weights=word, minlength=n)
        excess += np.bincount(owner, weights=np.maximum(word - _STRONG, 0), minlength=n)
        count += np.bincount(owner, minlength=n)
        size += np.bincount(owners, weights=np.add.reduceat(inside, starts, dtype=float), minlength=n)
    count, size = np.maximum(count, 1), np.maximum(size, 1)
    return np.stack([20 * total / size, strongest / 3, 20 * excess / count, np.ones(n)], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) to every document.

    Null and empty texts hold no evidence and get the score of a text without
    any.  Without labels of both kinds every score is the share of toxic
    labels, or 0 without labels.  Columns named score or predicted are replaced.
    """
    W.small_batches(docs)
    spark = docs.sparkSession
    sample = W.training_labels(labels, "toxic", LABEL_LIMIT)
    path = scratch_path(spark, "expressions")
    found = expression_ratios(docs, sample, path).toArrow()
    discard(spark, path)
    table = GramTable(found["code"].to_numpy(), found["ratio"].to_numpy())
    shared = spark.sparkContext.broadcast(table)

    def evidence_of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(evidence(texts.tolist(), shared.value)))

    some = W.labelled(docs, sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_LIMIT))
    rows = some.select("label", F.pandas_udf(evidence_of, "array<double>")("text").alias("x")).toPandas()
    if rows["label"].nunique() == 2:
        weights = fit_logistic(np.stack(rows["x"]), rows["label"].to_numpy(float))
    else:
        weights = np.array([0, 0, 0, 30.0 if len(rows) and rows["label"].iloc[0] == 1 else -30.0])

    def score(texts: pd.Series) -> pd.Series:
        z = evidence(texts.tolist(), shared.value) @ weights
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    scored = docs.withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", W.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
