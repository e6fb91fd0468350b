"""Helpers for the tests of the training-data operators; the session comes from the folder above."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    It has columns that operators use internally under other meanings.
    """
    def build(*rows):
        full = [(*row, "web")[:3] + ("x", 1) for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, key string, line int")
    return build
