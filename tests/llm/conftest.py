"""Small tables that the tests of the training-data operators build themselves."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table made of the given (doc_id, text) rows; its other columns clash with operator columns."""

    def build(rows):
        schema = "doc_id long, text string, row string, n_words int, ids string, spans string"
        return spark.createDataFrame([(i, t, "r", 7, None, "s") for i, t in rows], schema)

    return build
