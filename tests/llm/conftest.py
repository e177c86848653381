"""Fixtures for the tokenizer files in ``TOKENIZER_DIR``."""

import pytest

from pulseframe.llm import queries
from pulseframe.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path(queries.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_path(queries.PIECE_TOKENIZER)
