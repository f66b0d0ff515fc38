import pytest

from tests.llm.corpus import read_sample_lookup


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    return read_sample_lookup(corpus_dir, "documents", "doc_id", "text")
