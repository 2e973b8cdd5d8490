"""Exact copies by plain Python, with texts that are common enough to be cut into parts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.conftest import ODD_TEXTS
from trialmart.llm import copies


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("part_rows", [5, 10_000])
def test_groups_match_plain_python(make_docs, monkeypatch, part_rows):
    monkeypatch.setattr(copies, "PART_ROWS", part_rows)
    rng = random.Random(1)
    texts = ODD_TEXTS + [rng.choice(["a b", "a  b", "a\t\nb", " a b", "A b", "a b c", "é", "", None, "a\x00b"]) for _ in range(200)]
    ids = rng.sample(range(1000), len(texts))
    groups = defaultdict(list)
    for i, text in zip(ids, texts):
        groups[plain(text)].append(i)
    rows = copies.copies(make_docs(texts, ids=ids)).collect()
    assert len(rows) == len(texts)
    text_of = dict(zip(ids, texts))
    for r in rows:
        same = groups[plain(text_of[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain(text_of[r.doc_id]).encode()).hexdigest()
    stay = copies.without_copies(make_docs(texts, ids=ids))
    assert sorted(r.doc_id for r in stay.collect()) == sorted(map(min, groups.values()))


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = copies.copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    # Exactly one row of each text stays, also of repeated rows and of those without an id.
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    stay = copies.without_copies(odd_docs)
    assert stay.columns == odd_docs.columns and stay.count() == len({r.text_sha256 for r in rows})
    assert copies.copies(no_docs).count() == 0 and copies.without_copies(no_docs).count() == 0
