"""Made-up documents with the odd rows that every text operator must handle."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, text_2 string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from texts; two extra columns have names that operators use themselves."""
    def make(texts, langs=None):
        rows = [(i, text, (langs or {}).get(i), None, len(text or ""), "kept", "other") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t", "...", "é", "\U0001F600 \U0001F600", "word", "word", "long " * 50_000, "x" * 200_000]
