"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from presstrace.llm import post
from presstrace.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    """Load the reference tokenizer from the ``tokenizers`` library, which encodes each text without chunking."""
    return Tokenizer.from_file(str(tokenizer_dir / VOCABULARY_FILE))


@pytest.fixture
def with_relays(monkeypatch) -> None:
    """Force two-hop packet routing, as used for a corpus with a very large number of blocks."""
    monkeypatch.setattr(post, "MOST_DIRECT_RECEIVERS", 3)
