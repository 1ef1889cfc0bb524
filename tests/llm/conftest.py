"""Shared corpus fixtures for the LLM tests."""

import pytest

from leadflume.llm.queries import PSEUDONYM_SECRET_CONF
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    rows = [
        (doc_id, text, "en" if i % 2 else None)
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    labels = [(doc_id, int(len(text or "") > 300)) for doc_id, text in EDGE_CASE_ROWS]
    labels += [(57, 0), (57, None), (999, 1), (1, 5)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), rows, labels, CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"), [])


@pytest.fixture
def pseudonym_key(spark):
    # Dummy secret, for tests only.
    spark.conf.set(PSEUDONYM_SECRET_CONF, "test key")
    yield b"test key"
    spark.conf.unset(PSEUDONYM_SECRET_CONF)
