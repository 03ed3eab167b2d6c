import pytest

from daybook.llm.jobs import MULTILINGUAL_VOCABULARY
from daybook.llm.vocabulary import load_vocabulary
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    load_ranks,
    build_tiktoken_encoding,
)


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that returns tiktoken's token IDs for a text."""
    encoding = build_tiktoken_encoding(load_ranks(MULTILINGUAL_VOCABULARY))
    return lambda text: encoding.encode_ordinary(text or "")
