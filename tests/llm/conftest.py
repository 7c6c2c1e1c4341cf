import pytest


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made up for the tests: null, empty, blank and long texts, repeated rows, and clashing column names."""
    long = "word " * 30_000 + "x" * 50_000
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t ", 0), (4, "é", 0), (5, "a b c d", 0), (5, "a b c d", 0), (None, "a b c d", 0),
            (6, long, 0), (7, "▁ token ▁\n\n日本語 🙂", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score int").withColumnsRenamed({"score": "n_words"})


@pytest.fixture(params=["documents", "odd_rows", "empty"])
def table(request, documents, odd_rows):
    return {"documents": documents, "odd_rows": odd_rows, "empty": odd_rows.limit(0)}[request.param]
