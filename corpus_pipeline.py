"""Cleaning of a text corpus: bad, repeated and benchmark documents go, personal data is masked, the rest is encoded.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns what the next one works on, with the columns of the documents table
(doc_id, text, lang, source, n_chars); the last returns the encoded corpus.
``folder`` holds the tables that steps look things up in (labels, benchmark).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import bpe, decontamination, personal_data, quality_classifier, simhash
from sessioncast.session import scratch_path
from sessioncast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_classifier.score_quality(docs, read_table(spark, folder, "labels"))
    return scored.where("predicted = 1").select(docs.columns)


def keep_first_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    marked = decontamination.mark_leaks(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    vocabulary = bpe.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoded = bpe.encode(docs, vocabulary)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a Parquet table in the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
