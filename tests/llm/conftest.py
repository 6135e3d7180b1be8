"""Fixtures for corpus data directories and reference tokenizers."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def corpus(tmp_path, small_dir):
    return lambda **tables: write_corpus(tmp_path, small_dir, **tables)
