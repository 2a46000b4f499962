from __future__ import annotations

import pytest

from tests.llm.support import edge_case_documents, read_sample_rows, write_documents


@pytest.fixture(scope="session")
def corpus(data_root) -> list[tuple]:
    """Return (doc_id, text, source) rows from the smallest sample dataset, plus the edge-case documents."""
    return (
        read_sample_rows(data_root, "documents", "doc_id", "text", "source")
        + edge_case_documents()
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, data_root, tmp_path_factory) -> str:
    labels = read_sample_rows(data_root, "labels", "doc_id", "quality") + [
        (None, 1),
        (900, None),
        (910, 1),
        (910, 1),
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus, labels)
