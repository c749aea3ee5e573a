"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Builds a table of documents from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
