import pytest


@pytest.fixture
def docs(spark):
    """A table of (doc_id, text) from a list of texts or of (doc_id, text)."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
