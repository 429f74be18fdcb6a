import pytest

from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Path to a small corpus of edge-case rows."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Path to an empty corpus."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
