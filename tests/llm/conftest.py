"""Fixtures for the tokenizer and the smallest sample of the corpus tables."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rosterlake.llm import queries


@pytest.fixture(scope="session")
def tiny_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def tokenizer_path():
    return queries.tokenizer_path()


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
