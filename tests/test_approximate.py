"""Approximate summaries and sampling held against the whole table."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialmart.plans import approximate
from trialmart.plans.staging import staged_trial_records


def test_sample_is_stratified_and_repeatable(spark, sf_dir):
    from trialmart.sources.tables import read_trial_records
    raw = read_trial_records(spark, sf_dir)
    sample = approximate.run_sample_studies_by_type(spark, sf_dir)
    again = approximate.run_sample_studies_by_type(spark, sf_dir)
    assert sorted(r.record_id for r in sample.collect()) == sorted(r.record_id for r in again.collect())
    assert sample.count() == sample.select("record_id").distinct().count()
    strata = raw.groupBy(F.col("protocolSection.designModule.studyType").alias("t")).count().collect()
    kept = {r.study_type: r["count"] for r in sample.groupBy("study_type").count().collect()}
    for row in strata:
        if row.t is None:
            continue
        n, f = row["count"], 0.1
        assert abs(kept.get(row.t, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    # Real ids only.
    assert sample.join(raw, "record_id", "left_anti").count() == 0


def _staged(spark):
    return staged_trial_records(spark, data_dir("odd")).select(
        "nct_id", "phases", "enrollment_count", "conditions", F.col("locations.country").alias("countries")).collect()


def test_distinct_conditions_are_within_five_percent(spark):
    conditions, countries = defaultdict(set), defaultdict(set)
    for r in _staged(spark):
        if r.nct_id is not None:
            conditions[r.nct_id] |= {c for c in r.conditions or [] if c is not None}
            countries[r.nct_id] |= {c for c in r.countries or [] if c is not None}
    exact = defaultdict(set)
    for study, names in countries.items():
        for country in names if conditions[study] else ():
            exact[country] |= conditions[study]
    found = {r.country: r.approx_conditions for r in approximate.run_approx_distinct_conditions_by_country(spark, data_dir("odd")).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[country] - len(names)) <= 0.05 * len(names) for country, names in exact.items())


def test_frequent_conditions_are_all_found(spark):
    listings = Counter(c for r in _staged(spark) for c in r.conditions or [] if c is not None)
    found = {r.condition_name: r.approx_listings for r in approximate.run_approx_top_conditions(spark, data_dir("odd")).collect()}
    assert found == {name: n for name, n in listings.items() if n >= 0.01 * listings.total()}


def test_quantiles_have_about_the_right_rank(spark):
    groups = defaultdict(list)
    for r in _staged(spark):
        if r.enrollment_count is not None:
            groups[r.phases].append(r.enrollment_count)
    rows = approximate.run_approx_enrollment_quantiles(spark, data_dir("odd")).collect()
    assert {r.phases for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.phases])
        assert r.n_records == len(values)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert value in values and low <= q * len(values) + 0.01 * len(values) + 1 and high >= q * len(values) - 0.01 * len(values)
