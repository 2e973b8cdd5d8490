"""Packed sequences: every token once, gapless, in few sequences, with the vocabulary library's ids."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import ODD_TEXTS, prose
from trialmart.llm.bpe import WordTokenizer
from trialmart.llm.packing import fullest, pack, plan, token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def library_ids(tokenizer, text):
    return tokenizer._exact.encode(text or "", add_special_tokens=False).ids + [0]


def test_ids_equal_those_of_the_library(tokenizer):
    rng = random.Random(1)
    texts = [*ODD_TEXTS[:8], "don't WE'LL x'sy", "<|endoftext|> a<|startoftext|>b", "İstanbul ΣΑΣ naïve", "12.5% №5 ½", "é ́", "a b\u0085c"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 0x250), rng.randrange(0x250, 0x3000)])) for _ in range(40)) for _ in range(300)]
    ids, ends = token_ids(pa.array(texts), tokenizer)
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == library_ids(tokenizer, text), text


def test_fullest_combination_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        chosen = fullest(dict(Counter(items)), 40)
        longest, rest = max(items), list(items)
        rest.remove(longest)
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums}
        assert not chosen - Counter(items)
        assert sum(chosen.elements()) == longest + max(s for s in sums if longest + s <= 40)


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(3)
    sizes = np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1)
    places = plan(dict(zip(*(a.tolist() for a in np.unique(sizes, return_counts=True)))))
    assert places[:, 3].max() <= np.ceil(sizes.sum() / 2048) + 2


def test_packed_documents_are_whole_and_gapless(make_docs, tokenizer):
    rng = random.Random(4)
    texts = [None, "", *(prose(rng, rng.choice([5, 100, 400, 3000])) for _ in range(60))]
    rows = pack(make_docs(texts).repartition(3), tokenizer).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = library_ids(tokenizer, text)
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in parts] == [(k, s, min(2048, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 2048))]
        assert [r.ids_crc32 for r in parts] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in parts]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_odd_rows_and_empty_tables(odd_docs, no_docs, tokenizer):
    assert pack(odd_docs, tokenizer).where("start = 0").count() == odd_docs.count()
    assert pack(no_docs, tokenizer).count() == 0
