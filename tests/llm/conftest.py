"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import make_edge_case_texts, read_texts, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(spark, sample_dir, tmp_path_factory):
    """Return a corpus directory containing both sample and edge-case documents."""
    sample_rows = [(doc_id + 1000, text) for doc_id, text in read_texts(sample_dir)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_edge_case_texts() + sample_rows,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    """Return a corpus directory in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
