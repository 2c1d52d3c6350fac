import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder of the public tokenizer files, from TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, white-space runs, other scripts, special strings, long runs."""
    return [
        None, "", " ", "  ", "a  b", "a \n b", "\n\n a", "x  y", "a\t b \t c ", "it's  he'll 12３4 ½", "<|endoftext|> hi<|endoftext|>",
        "日本語のテキスト。" * 40, "Σας ΣΑΣ é", "\U0001f642\U0001f642 ", "aaaaaaaaaaaa" * 40, "ab" * 1500 + " z",
        "the quick brown fox " * 300, "the quick brown fox " * 300, "\x00 \x00", "A\r\n B",
    ]
