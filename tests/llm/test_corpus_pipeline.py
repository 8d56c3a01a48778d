"""The corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, folder)
        assert after.columns == names, name
        after = spark.createDataFrame(after.toPandas(), docs.schema)
        assert 0 < after.count() <= docs.count()
        docs = after


def test_whole_run(spark, data_dir):
    encoded = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert encoded.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert encoded.where("n_tokens <> size(ids)").count() == 0 < encoded.count()
