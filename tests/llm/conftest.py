from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents from texts, with columns that operators must ignore."""

    def make(texts: list[str | None], **more):
        rows = [(i, text, "ids", 0) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")

    return make
