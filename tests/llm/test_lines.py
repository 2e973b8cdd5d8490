"""Text counts by plain Python, and frequent lines that the test plants."""

import random
import re
from collections import Counter

from tests.llm.conftest import ODD_TEXTS, prose
from trialmart.llm.lines import COUNTS, judge


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        inside |= {i, i + 1, i + 2} if often[window] > 1 else set()
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def test_counts_match_plain_python(make_docs):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a b c\na b c\r\na b c\n\n d#*|<>", "x y x y x y x"]
    texts += ["".join(rng.choice("ab  \n\t#é") for _ in range(rng.randint(0, 200))) for _ in range(200)]
    rows = judge(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_counts(texts[r.doc_id])
        assert {c: r[c] for c in COUNTS} == expected
        assert r.base_failed == (expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"])


def test_documents_left_without_text_of_their_own_are_rejected(make_docs):
    rng = random.Random(2)
    shared = prose(rng, 100)
    texts = [f"{shared.upper() if i % 2 else shared}\n{prose(rng, 10)}" for i in range(8)] + [f"{shared}\n{prose(rng, 90)}" for _ in range(4)]
    sources = ["a"] * 6 + ["b"] * 2 + ["a"] * 4
    kept = {r.doc_id for r in judge(make_docs(texts, sources=sources), max_docs=5).where("kept").collect()}
    assert kept == {0, 6, 7, 8, 9, 10, 11}


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    assert judge(odd_docs).count() == odd_docs.count()
    assert judge(no_docs).count() == 0
