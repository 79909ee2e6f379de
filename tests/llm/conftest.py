"""Fixtures of the corpus tests: the stored tables, and a helper that builds small ones."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Rows of (doc_id, text) as a table; further columns have names that operators also use inside."""

    def build(texts, extra=True):
        rows = [(i, t, "x", 1) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        docs = spark.createDataFrame(rows, "doc_id long, text string, row string, key int")
        return docs if extra else docs.select("doc_id", "text")

    return build
