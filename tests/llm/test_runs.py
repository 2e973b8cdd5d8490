"""Periodic runs by trying every period at every place."""

import random

from trialmart.llm.runs import collapse, summary


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            shorter = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_plain_python(make_docs):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b\n", "c "][:rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))) for _ in range(1000)]
    texts += [" ".join([rng.choice("ab") for _ in range(rng.randint(1, 25))] * rng.randint(1, 7)) for _ in range(1000)]
    rows = {r.doc_id: r for r in collapse(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = plain_runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_the_longest_run_is_described(make_docs):
    rows = {r.doc_id: r for r in summary(collapse(make_docs(["x a a a a a a y b b b b b b z", "a b c a b c a b c a b c a", "no run"]))).collect()}
    assert tuple(rows[0])[1:6] == (2, 1, 6, 1, 6000)
    assert tuple(rows[1])[1:6] == (1, 0, 13, 3, 4333)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = collapse(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    # "yes no" 30,000 times over is one run, found without pairing all places.
    assert {(r.text, tuple(map(tuple, r.runs))) for r in rows if r.doc_id == 9} == {("yes no", ((0, 60_000, 2),))}
    assert collapse(no_docs).count() == 0
