"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import pytest

from kerbside.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def byte_tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def odd(request, spark):
    """Edge-case or empty input, both as (`doc_id`, `text`) rows and as a DataFrame with conflicting columns."""
    return request.param, make_documents(spark, request.param, clashing=True)
