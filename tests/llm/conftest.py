"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **columns):
        rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """A function that makes reproducible prose from a small vocabulary."""

    def make(words: int, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """NULLs in every column, empty, blank and long texts, repeated rows and repeated keys."""
    long = "\n".join(prose(40, s) for s in range(300))
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t\n ", "en", "a", 5), (None, prose(60, 1), "en", None, 1),
        (4, prose(60, 1), None, "b", 1), (5, long, "en", "b", 1), (5, long, "en", "b", 1), (6, "x", "en", "b", 1),
        (6, prose(30, 2), "en", "b", 1), (7, "é ß 漢字 \U0001f600 end", "de", "c", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)
