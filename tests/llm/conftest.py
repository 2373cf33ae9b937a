from __future__ import annotations

import pytest

from placelink.llm.tables import read_table


@pytest.fixture(scope="session")
def docs_of(table):
    """Return a factory that builds a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""

    def build_docs(texts):
        return table(
            "doc_id long, text string",
            [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)],
        )

    return build_docs


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")
