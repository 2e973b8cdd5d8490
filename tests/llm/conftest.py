"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string, starts string, _in_doc string"


def prose(rng: random.Random, n_words: int, letters: str = "abcdefgh") -> str:
    """Invented sentences of five to twelve words."""
    words, left = [], 0
    for _ in range(n_words):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
        words.append(word if left else word.capitalize())
        left = rng.randint(5, 12) if not left else left - 1
        if not left:
            words[-1] += "."
    return " ".join(words)


ODD_TEXTS = [None, "", " \n\t ", "word", "two words", "éÉ 日本語 \U0001f600", "a\x00b", "1234 5678", "x" * 50_000, "yes no " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, repeated rows, one id with two texts, very long texts, columns with clashing names."""
    rng = random.Random(3)
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(20, prose(rng, 80))] * 2 + [(21, prose(rng, 70)), (21, prose(rng, 70)), (None, prose(rng, 60)), (None, None)]
    return spark.createDataFrame([(i, text, "en" if i else None, None if i == 3 else "host", None, "s", "c", "t", "d") for i, text in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        return spark.createDataFrame(list(zip(ids or range(n), texts, langs or ["en"] * n, sources or ["host"] * n, [len(t or "") for t in texts], ["s"] * n, ["c"] * n, ["t"] * n, ["d"] * n)), SCHEMA)
    return make
