import pytest


@pytest.fixture()
def docs(spark):
    """Documents from a list of texts (doc_id is the place in the list), with a column of a clashing name."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, words string")

    return make
