"""Small made-up documents that hold the cases every text operator must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"

#: Made-up rows: null and empty texts, repeated rows, ties, odd characters.
ODD_DOCS = [
    (1, None, None, None, None, "x"),
    (2, "", "en", "a", 0, "x"),
    (3, "One two three", "en", "a", 13, None),
    (3, "One two three", "en", "a", 13, None),
    (4, "one TWO three", "en", "b", 13, "y"),
    (5, " \t\n ", None, "a", 4, "y"),
    (6, "a  b \u2581c\nÉÜ\x00\U0001f600 d ", "fr", "a", 19, "y"),
    (7, "word " * 30_000, "en", "a", 150_000, "y"),
    (None, "no id here", "en", "a", 10, "y"),
    (8, "No id here", "en", "a", 10, "y"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_DOCS, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
