from __future__ import annotations

import pytest

#: Rows made up for these tests: nulls, empty texts, repeats and ties.
ODD = [(1, None), (2, ""), (3, "   \n\t"), (None, "a row without an id"), (7, "short"), (7, "short")]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    return make
