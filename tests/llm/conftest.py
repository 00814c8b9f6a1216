import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list:
    """Texts of several kinds, odd ones included, made up for the tests."""
    words = ["The", "quick", "brüne", "Zoë's", "naïve", "don't", "12,345", "漢字", "😀", "x" * 300, "<|endoftext|>", "\x1c", "　"]
    mixed = [" ".join(words[i:] + words[:i]) for i in range(len(words))]
    return [None, "", " ", "\n\n a  b \n", "a\tb", "no  single   spaces ", " lead", "trail\n", "ab " * 2000, *mixed, *mixed]
