"""Shared fixtures for the tokenizer and the sample corpus."""

import pytest
from tokenizers import Tokenizer

from cauriflow.llm.vocabulary import Vocabulary, default_tokenizer_path, load_vocabulary


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary(default_tokenizer_path())


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"
