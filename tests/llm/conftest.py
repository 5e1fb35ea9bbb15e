import os

import pytest
from tokenizers import Tokenizer

from sunledger.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        f"Set TOKENIZER_DIR to the folder with {DEFAULT_TOKENIZER}."
    )


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a function that encodes a full text to token IDs using the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_buckets(monkeypatch):
    """Reduce the bucket size so a small corpus is counted across several buckets, like a large one."""
    monkeypatch.setattr("sunledger.llm.census.BUCKET_KEYS", 2000)
