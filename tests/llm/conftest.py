import pytest


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and columns named like results; all made up."""
    long = "words of a long text that goes on and on\n" * 20_000
    texts = [None, "", " \n\t", "one", "é ü ß 漢字", long, "x" * 300_000, "the same text stands here several times over"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 3 + [(None, "no id"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("*", "'old' AS score", "1 AS predicted", "2 AS rules", "3 AS label", "4 AS quality", "5 AS toxic")
