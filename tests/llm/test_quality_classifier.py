"""Quality scores on labels that the model has not seen, and on odd documents."""

import numpy as np

from sessioncast.llm.quality_classifier import quality_scores, score_quality


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    assert len(rows) > 300 and (rows["quality"] == rows["predicted"]).mean() > 0.95


def test_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(8)] + [(None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        scored = score_quality(odd_docs, known)
        assert set(scored.columns) == set(odd_docs.columns)
        rows = scored.toPandas()
        assert len(rows) == odd_docs.count() and rows["score"].between(0, 1).all()
        assert (rows["predicted"] == (rows["score"] >= 0.7)).all()
        assert rows[rows["doc_id"] == 7]["score"].nunique() == 1
    assert np.allclose(rows["score"], 0)
    assert score_quality(odd_docs.where("false"), labels).collect() == []
