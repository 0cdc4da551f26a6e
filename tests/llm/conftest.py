"""Builders of small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) rows, over several partitions."""

    def make(rows, **extra):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(3)

    return make
