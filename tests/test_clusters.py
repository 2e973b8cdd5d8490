"""Condition-name clusters against a brute-force grouping in Python."""

from __future__ import annotations

from collections import Counter

from trialmart.functions.names import condition_signature_text
from trialmart.plans import clusters


def test_signature_ignores_case_accents_order_and_punctuation():
    same = ["Breast Cancer", "cancer, breast", " BREAST  cancer ", "Breast-Cancer"]
    assert len({condition_signature_text(n) for n in same}) == 1
    assert condition_signature_text("Diabète") == condition_signature_text("Diabete")
    assert condition_signature_text("Café") == condition_signature_text("Café")
    assert condition_signature_text("Asthma") != condition_signature_text("Asthma Type 2")
    assert condition_signature_text("...") is None


def test_clusters_match_brute_force(spark):
    names = ["Asthma", "asthma", "Asthma ", "Breast Cancer", "Cancer, Breast", "Cancer, Breast", "COPD", None, "..."]
    bridge = spark.createDataFrame([(f"N{i}", n) for i, n in enumerate(names)], "nct_id string, condition_name string")
    got = {r.condition_name: r for r in clusters.cluster_condition_names(bridge.where("condition_name is not null")).collect()}
    listings = Counter(n for n in names if n is not None)
    groups = {}
    for name in listings:
        groups.setdefault(condition_signature_text(name) or name, []).append(name)
    for key, members in groups.items():
        label = sorted(members, key=lambda m: (-listings[m], m))[0]
        for m in members:
            row = got[m]
            assert row.cluster_key == key
            assert row.cluster_label == label
            assert row.cluster_size == len(members)
            assert row.cluster_listings == sum(listings[x] for x in members)
            assert row.listings == listings[m]
