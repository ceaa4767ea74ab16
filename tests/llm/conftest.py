"""Small documents that the tests build, odd ones included."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def build(texts, schema=SCHEMA):
        """Texts, or whole rows, as a table of documents."""
        rows = [t if isinstance(t, tuple) else (k, t, "en", "a", len(t or "")) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, schema)

    return build
