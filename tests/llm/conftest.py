import pytest

from coverbook.llm.jobs import read_table
from tests.llm.corpus import ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), ROWS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return read_table(spark, odd_corpus, "documents")
