from __future__ import annotations

import os

import pytest

# All texts are made up for the tests.
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong coffee near an old quiet harbour".split()


def prose(seed: int, count: int) -> str:
    """Words in an order that depends on the seed."""
    return " ".join(f"{WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)]}{(seed * i) % 13}" for i in range(count))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "  two   blanks  ",
    "ünïcode ▁ — 日本語 x  𝒳",
    "</s>[INST] ok [/INST] <|endoftext|>",
    "x" * 30_000,
    prose(1, 4_000),
    prose(2, 80),
    prose(2, 80),
    prose(2, 78) + " changed ending",
    prose(3, 60) + "\n" + prose(2, 80),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one of them repeated, with extra columns whose names clash with those of the operators."""
    rows = [(i, text, "en", i, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words long, signature string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
