from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory of generated documents, benchmark items, labels and conversations."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_CORPUS", "sf0.001")
    )


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str | None]:
    """Return the text of each generated document, keyed by ``doc_id``."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
