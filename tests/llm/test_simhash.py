"""Near-duplicate groups against all pairs."""

import random
import re

import pyarrow as pa
import xxhash

from tests.llm.conftest import prose
from trialmart.llm.simhash import fingerprints, keep_first_of_groups, near_duplicates, near_links


def plain_fingerprint(text, n=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Smallest key reachable over fingerprints at most three bits apart, by brute force."""
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_match_the_definition():
    rng = random.Random(1)
    texts = [None, "", " ", "One", "one TWO", "Été ÉTÉ a b\tc\nd", *(prose(rng, n) for n in (3, 4, 50, 300))]
    assert fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


def test_groups_match_all_pairs(make_docs):
    rng = random.Random(2)
    texts = [prose(rng, 400) for _ in range(12)]
    for base in list(texts[:6]):
        words = base.split()
        for _ in range(5):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    got = {r.doc_id: r.component_id for r in near_duplicates(make_docs(texts)).collect()}
    expected = groups_of({i: plain_fingerprint(t) for i, t in enumerate(texts)})
    assert got == expected
    assert len(set(expected.values())) < len(texts)


def test_links_of_a_dense_cluster_are_all_found(spark):
    """Hundreds of fingerprints share signatures, so that groups are split level by level."""
    rng = random.Random(4)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for _ in range(1500)}
    values |= {rng.getrandbits(63) for _ in range(50)}
    got = {frozenset((r.fp, r.other)) for r in near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    values = list(values)
    expected = {frozenset((a, b)) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 3}
    assert got == expected


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    wordless = {r.component_id for r in rows if r.fp == 0}
    assert wordless == {0}
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_is_kept(make_docs, odd_docs):
    rng = random.Random(5)
    a, b = prose(rng, 100), prose(rng, 100)
    docs = make_docs([a, b, a, a, b])
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    ids = [r.doc_id for r in keep_first_of_groups(odd_docs).collect()]
    assert ids.count(20) == 1 and ids.count(None) == 2
