"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def table(spark):
    """A function that makes a table of documents from (id, text) pairs, with columns whose names clash."""

    def make(rows):
        # Columns that the operators use inside or add themselves.
        return spark.createDataFrame(
            [(i, text, "x", 1, 2, 3.0, "y", True) for i, text in rows],
            "doc_id long, text string, part string, size int, n long, score double, line string, kept boolean",
        ).repartition(3)

    return make
