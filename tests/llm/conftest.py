import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) pairs or (doc_id, text, lang) triples."""

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, "made up", 0) for r in rows], DOCS)

    return build
