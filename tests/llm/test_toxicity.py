"""Toxicity scores on labels that the model has not seen."""

import pickle

import numpy as np

from sessioncast.llm.toxicity import GramTable, score_toxicity, toxicity_scores


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = toxicity_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = scored.join(labels, "doc_id").select("toxic", "score").toPandas()
    ranks = rows["score"].rank()
    toxic = rows["toxic"] == 1
    above = ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2
    assert above / (toxic.sum() * (~toxic).sum()) > 0.9


def test_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(i, None, i % 2) for i in range(8)] + [(None, 1, 1), (3, 0, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.where("false")):
        rows = score_toxicity(odd_docs, known).toPandas()
        assert len(rows) == odd_docs.count() and rows["score"].between(0, 1).all()
        assert (rows["predicted"] == (rows["score"] >= 0.3)).all()
        assert rows[rows["doc_id"] == 7]["score"].nunique() == 1
    assert np.allclose(rows["score"], 0)
    assert score_toxicity(odd_docs.where("false"), labels).collect() == []


def test_table_finds_every_code_after_a_copy():
    random = np.random.default_rng(3)
    codes = np.unique(random.integers(1, 1 << 60, 50_000, dtype=np.uint64))
    values = random.normal(size=len(codes)).astype(np.float32)
    table = pickle.loads(pickle.dumps(GramTable(codes, values)))
    assert (table.lookup(codes) == values).all()
    assert (table.lookup(codes + np.uint64(1 << 61)) == 0).all()
    assert len(pickle.dumps(table)) < 13 * len(codes)
