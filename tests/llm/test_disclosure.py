"""Personal data by plain patterns, and names that always stand beside an address. All of it is made up."""

import random
import re

from tests.llm.conftest import prose
from trialmart.llm.disclosure import all_spans, find_personal, personal_spans, revealing_terms, sanitise, scan, spans_text
from trialmart.session import cut_lineage


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), m.end(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_plain_ones():
    rng = random.Random(1)
    parts = ["a.b@c.de", "@c.d", "x@y", "@", ".", "-", " ", "+1 (555) 010-9999", "+", "(", "4111 1111 1111 1111", "4111111111111112", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "0001", "7", "é", "word", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert find_personal(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1 " * 100_000, "@a." * 100_000):
        find_personal(text)


def test_terms_that_give_an_address_away_are_found(make_docs):
    rng = random.Random(2)
    texts = [f"{prose(rng, 30)} Zorbwick writes from zw@mail.example today {prose(rng, 30)}" for _ in range(6)]
    texts += [f"{prose(rng, 20)} today from {i}x@mail.example {prose(rng, 20)}" for i in range(20)]
    texts += [f"{prose(rng, 20)} writes from home today {prose(rng, 20)}" for _ in range(60)]
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in personal_spans(docs).withColumn("all", spans_text(all_spans())).collect()}
    for i in range(6):
        found = {texts[i][s.start:s.end] for s in rows[i].terms}
        assert "Zorbwick" in found and not found & {"from", "today"}
        assert rows[i]["all"].startswith("term:")
    assert not any(rows[i].terms for i in range(6, len(texts)))
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "zw@mail" not in clean[0] and "Zorbwick" not in clean[0] and "[email]" in clean[0] and clean[30] == texts[30]


def test_copied_documents_do_not_hide_a_term(make_docs):
    rng = random.Random(5)
    held = [f"{prose(rng, 20)} Zorbwick zw@mail.example {prose(rng, 20)}" for _ in range(3)]
    texts = held * 60 + [prose(rng, 30) for _ in range(300)]
    rows = {r.doc_id: r.terms for r in personal_spans(make_docs(texts)).collect()}
    assert all("Zorbwick" in {texts[i][s.start:s.end] for s in rows[i]} for i in range(180))


def test_names_inside_longer_words_are_found(make_docs):
    rng = random.Random(6)
    texts = [f"{prose(rng, 20)} O'Zorbick Quimby-Vance user=wexford7 zw@mail.example {prose(rng, 20)}" for _ in range(5)]
    texts += [prose(rng, 30) for _ in range(100)]
    rows = {r.doc_id: r.terms for r in personal_spans(make_docs(texts)).collect()}
    for i in range(5):
        assert {"Zorbick", "Quimby", "Vance", "wexford"} <= {texts[i][s.start:s.end] for s in rows[i]}


def test_a_name_far_from_its_address_is_found_in_the_whole_text(make_docs):
    rng = random.Random(7)
    texts = [f"Quimbex {prose(rng, 30)} Zorbwick zw@mail.example {prose(rng, 40)} zorbwick" for _ in range(5)]
    texts += [prose(rng, 30) for _ in range(100)] + ["Quimbex Zorbwick"]
    rows = {r.doc_id: r.terms for r in personal_spans(make_docs(texts)).collect()}
    for i in range(5):
        assert [texts[i][s.start:s.end] for s in rows[i]] == ["Quimbex", "Zorbwick", "zorbwick"]
    assert not rows[105]


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    assert personal_spans(odd_docs).count() == odd_docs.count()
    clean = sanitise(odd_docs)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert sanitise(no_docs).count() == 0


def test_counts_are_summed_before_terms_are_joined(make_docs):
    rng = random.Random(8)
    docs = make_docs([f"{prose(rng, 20)} Zorbwick zw@mail.example {prose(rng, 20)}" for _ in range(5)] + [prose(rng, 30) for _ in range(50)])
    revealing = revealing_terms(docs, cut_lineage(scan(docs)))[1]
    assert "LeftSemi" not in revealing._jdf.queryExecution().optimizedPlan().toString()
    assert "zorbwick" in {term for r in revealing.collect() for term in r.terms}
