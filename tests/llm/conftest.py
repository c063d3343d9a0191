import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts made up for the tests: empty, missing, long, oddly spaced and many-scripted ones."""
    return [None, "", " ", "   ", "a", "Hello, world! It's 42.", " lead", "trail ", "two  spaces   three", "tab\tand\nline \n end\n\n x",
            "Été déjà  vu — naïve", "中文 混排 text", "👩‍👩‍👧 emoji", "nbsp here   x", "▁ mark ▁▁x a▁ b", "é combining ́x",
            "x" * 5000, "word " * 3000, "Hello, world! It's 42.", "don't WE'LL they're", "<s> </s> <unk> <|endoftext|>", "\x00\x01 control \x1f x"]
