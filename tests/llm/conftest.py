import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Rows of (doc_id, text, note); ``note`` is a column that an operator doesn't know."""
    return lambda *rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, note string")
