import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from rows (doc_id, text), with a column whose name operators use inside."""
    def make(rows, extra="key"):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], f"doc_id long, text string, {extra} string")

    return make
