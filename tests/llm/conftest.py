import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Builds documents from (doc_id, text) pairs, with further columns whose names clash with those of results."""

    def make(rows, **more):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string, block string, n_bytes string"
        return spark.createDataFrame(
            [(i, t, "en", more.get("source", "s"), None if t is None else len(t), None, "x", None) for i, t in rows], schema)

    return make
