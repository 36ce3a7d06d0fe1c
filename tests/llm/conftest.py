"""Shared fixtures for the sample corpus."""

import pytest

from rollscore.sources.warehouse import read_table


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    """Return (doc_id, text) tuples for the 1,000 sample documents."""
    docs = read_table(spark, sample_dir, "documents")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
