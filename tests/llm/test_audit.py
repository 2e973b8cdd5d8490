"""The interaction of filters, by applying them one after the other to small made-up documents."""

import random
import re
from collections import Counter
from itertools import permutations

from trialmart.llm import audit
from trialmart.llm.audit import failed_filters, interaction_report


def plain_report(texts, langs, labels):
    rows = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), any((t or "") == text for t in texts[:i])]
        rows.append((langs[i] or "", {name for name, hit in zip("ABCDE", failed) if hit}, labels.get(i, (0, 0))))
    counts, removed = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, (good, toxic) in rows:
            for step, name in enumerate(order, 1):
                key, earlier = (part, order, step), failed & set(order[:step - 1])
                goes = name in failed and not earlier
                for column, hit in enumerate((not earlier and not goes, goes, name in failed and earlier, failed == {name}, goes and good == 1, goes and toxic == 1)):
                    counts[key, column] += bool(hit)
                removed[part, name] += goes
    return {(*key, *(counts[key, c] for c in range(6)), removed[key[0], key[1][key[2] - 1]]) for key, _ in counts}


def test_report_matches_plain_python(spark, make_docs):
    rng = random.Random(3)
    pool = ["".join(rng.choice([f"w{rng.randint(0, rng.choice([20, 9999]))} ", "Xy ", "é "][:rng.choice([1, 1, 3])]) for _ in range(rng.choice([20, 230, 260]))) for _ in range(60)]
    texts = [rng.choice([*pool, None, "", "a #b"]) for _ in range(150)]
    langs = [rng.choice(["en", "de", None, ""]) for _ in texts]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.sample(range(150), 90)}
    table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in interaction_report(make_docs(texts, langs=langs), table).collect()} == plain_report(texts, langs, labels)


def test_few_counters_only_cost_comparisons(make_docs, monkeypatch):
    """With all texts on a few counters every one may be repeated, and the result is the same."""
    monkeypatch.setattr(audit, "BLOCK", 8)
    texts = [f"text {i % 70}" for i in range(100)]
    later = {r.doc_id for r in failed_filters(make_docs(texts)).collect() if r.mask & audit.DUPLICATE}
    assert later == set(range(70, 100))


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(None, 1, 1), (3, None, None), (3, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    assert failed_filters(odd_docs).count() == odd_docs.count()
    report = interaction_report(odd_docs, labels).collect()
    assert {r.part for r in report} == {"", "en"} and len(report) == 2 * 600
    assert interaction_report(no_docs, labels).count() == 0
