"""Held-out accuracy of the learned operators on made-up documents with a planted signal."""

import random
import zlib

import pyarrow as pa

from tests.llm.conftest import prose
from trialmart.llm.language import fit_languages, identify
from trialmart.llm.quality import fit_quality, keep_good, score_quality
from trialmart.llm.sampling import within_chars
from trialmart.llm.toxicity import fit_toxicity, score_toxicity

ODD_LABELS = [(1, 1, 0), (1, None, None), (2, 0, 1), (None, 1, 1)]
LABELS = "doc_id long, quality int, toxic int"


def is_held_out(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_language_of_unseen_documents(make_docs, odd_docs, no_docs):
    rng = random.Random(1)
    letters = {"xx": "abcdefgh", "yy": "mnopqrst", "zz": "éèüöñaei"}
    langs = [rng.choice(list(letters)) for _ in range(150)]
    docs = make_docs([prose(rng, 30, letters[lang]) for lang in langs], langs=langs)
    model = fit_languages(docs)
    rows = identify(docs, model).collect()
    assert all(r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    unseen = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]
    assert sum(unseen) >= 0.97 * len(unseen)
    odd = identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.lang_pred for r in odd if r.doc_id in (0, 1, 2, 7)} == {"und"}
    assert {r.lang_pred for r in identify(docs, fit_languages(no_docs)).collect()} == {"und"}


def test_quality_of_unseen_documents(spark, make_docs, odd_docs, no_docs):
    rng = random.Random(2)
    good = [rng.random() < 0.7 for _ in range(240)]
    texts = [prose(rng, 60) if g else " ".join(w + rng.choice(["###", "!!", " |"]) for w in prose(rng, 60).split()) for g in good]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(g), None) for i, g in enumerate(good)], LABELS)
    model = fit_quality(docs, labels)
    rows = score_quality(docs, model).collect()
    unseen = [r.predicted == good[r.doc_id] for r in rows if r.held_out]
    assert sum(unseen) >= 0.97 * len(unseen)
    kept = {r.doc_id for r in keep_good(docs, model).collect()}
    assert kept == {r.doc_id for r in rows if r.predicted}
    assert score_quality(odd_docs, model).count() == odd_docs.count()
    assert keep_good(odd_docs, model).columns == odd_docs.columns
    constant = fit_quality(no_docs, spark.createDataFrame(ODD_LABELS, LABELS))
    assert score_quality(odd_docs, constant).where("score = 0.5").count() == odd_docs.count()


def test_toxicity_of_unseen_documents(spark, make_docs, odd_docs, no_docs):
    """Invented insults with changing endings, one in each toxic text."""
    rng = random.Random(3)
    toxic = [rng.random() < 0.4 for _ in range(400)]
    texts = []
    for t in toxic:
        words = prose(rng, rng.choice([20, 200])).split()
        if t:
            words[rng.randrange(len(words))] = rng.choice(["zquorvy", "klumpwix"]) + "".join(rng.choice("abcd") for _ in range(rng.randint(0, 3)))
        texts.append(" ".join(words))
    docs = make_docs(texts)
    model = fit_toxicity(docs, spark.createDataFrame([(i, None, int(t)) for i, t in enumerate(toxic)], LABELS))
    unseen = [r.predicted == toxic[r.doc_id] for r in score_toxicity(docs, model).collect() if r.held_out]
    assert sum(unseen) >= 0.95 * len(unseen)
    assert score_toxicity(odd_docs, model).count() == odd_docs.count()
    constant = fit_toxicity(no_docs, spark.createDataFrame(ODD_LABELS, LABELS))
    assert score_toxicity(odd_docs, constant).where("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_a_rare_language_is_learned_from_all_its_documents(make_docs):
    """Two languages of made-up words, one of which has 3 documents in 3,000; few documents and words are taken of each."""
    rng = random.Random(8)
    common, rare = [prose(rng, 20, "abcdefgh") for _ in range(3000)], [prose(rng, 60, "qrstuvwx") for _ in range(12)]
    learnable = [i for i in range(10_000, 10_100) if zlib.crc32(str(i).encode()) % 3 != 1][:3]
    docs = make_docs(common + rare[:3], ids=[*range(3000), *learnable], langs=["aa"] * 3000 + ["bb"] * 3)
    model = fit_languages(docs, limit=20, max_words=50)
    assert model.languages == ["aa", "bb"]
    names, _ = model.predict(pa.array(rare[3:] + common[:50]))
    assert names.to_pylist() == ["bb"] * 9 + ["aa"] * 50


def test_training_texts_stay_within_the_characters_allowed(spark):
    sizes = {1: [10, 20, 30, 500], 0: [5, None, 40, 90]}
    rows = [(10 * y + i, None if n is None else "x" * n, y) for y, texts in sizes.items() for i, n in enumerate(texts)]
    kept = within_chars(spark.createDataFrame(rows, "doc_id long, text string, y int"), 130).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 10, 11, 12]
