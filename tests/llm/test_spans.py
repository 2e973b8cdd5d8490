"""Repeated passages that the test plants."""

import random

from tests.llm.conftest import prose
from trialmart.llm.spans import without_repeats


def test_planted_passage_stays_in_its_first_document_only(make_docs):
    rng = random.Random(1)
    passage = prose(rng, 60).removesuffix(".") + "."
    own = [prose(rng, 80).removesuffix(".") + "." for _ in range(6)]
    texts = [own[0], f"{own[1]} {passage} {own[2]}", f"{passage}\n{own[3]}", f"{own[4]} {passage}", own[5]]
    got = {r.doc_id: r.text for r in without_repeats(make_docs(texts)).collect()}
    assert got[0] == texts[0] and got[1] == texts[1] and got[4] == texts[4]
    assert got[2] == own[3] and got[3] == own[4]


def test_copies_are_emptied_or_dropped_and_phrases_stay(make_docs):
    rng = random.Random(2)
    text = prose(rng, 90)
    texts = [text, text, *(f"{prose(rng, 40).removesuffix('.')}. All rights reserved." for _ in range(4))]
    docs = make_docs(texts)
    assert {r.doc_id: r.text for r in without_repeats(docs, keep_empty=True).collect()} == {**dict(enumerate(texts)), 1: ""}
    assert sorted(r.doc_id for r in without_repeats(docs).collect()) == [0, 2, 3, 4, 5]


def test_a_passage_repeated_within_a_document_is_kept_once(make_docs):
    rng = random.Random(3)
    passage, end = prose(rng, 60).removesuffix(".") + ".", prose(rng, 30)
    assert without_repeats(make_docs([f"{passage} {passage} {end}"])).first().text == f"{passage} {end}"


def test_a_passage_that_begins_and_ends_inside_sentences_loses_its_whole_ones(make_docs):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    whole = f"{words(5)}. {words(6)}."
    shared = f"{words(30)}. {whole} {words(30)}"
    texts = [f"{words(9)} {shared} {words(9)}." for _ in range(2)]
    got = {r.doc_id: r.text for r in without_repeats(make_docs(texts)).collect()}
    assert got == {0: texts[0], 1: texts[1].replace(f"{whole} ", "")}


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = without_repeats(odd_docs, keep_empty=True)
    assert rows.columns == odd_docs.columns
    before, after = ([(r.doc_id, r.text) for r in d.collect()] for d in (odd_docs, rows))
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1] is None, pair[1] or "")
    assert sorted(after, key=key) == sorted(before, key=key)  # nothing repeats but whole rows
    assert without_repeats(no_docs).count() == 0
