"""Erasure round trips and surrogate keys."""

from __future__ import annotations

from trialmart.plans import curation

def test_erasure_leaves_no_matching_contact(spark, sf_dir):
    from trialmart.session import new_run_dir
    from trialmart.sources.tables import read_table, read_trial_records
    raw = read_trial_records(spark, sf_dir)
    requests = read_table(spark, sf_dir, "erasure_requests")
    root = new_run_dir(spark, "erasure-test")
    log = curation.erase_person_contacts_job(spark, raw, requests, root)
    assert log.agg({"contacts_removed": "sum"}).collect()[0][0] > 0
    rewritten = spark.table("raw.raw_studies")
    assert rewritten.count() == raw.count()
    assert curation.matching_contacts(rewritten, requests).count() == 0
    before = curation.contact_elements(raw).count()
    after = curation.contact_elements(rewritten).count()
    removed = curation.matching_contacts(raw, requests).select("record_id", "site_pos", "contact_pos").distinct().count()
    assert before - after == removed
    contacts_in = lambda df, sites: df.selectExpr(f"aggregate({sites}.contacts, 0, (n, c) -> n + greatest(size(c), 0)) AS n").agg({"n": "sum"}).first()[0]
    assert contacts_in(spark.table("staging.stg_study"), "locations") == after
    # Sites and studies stay.
    from trialmart.plans.analytics import site_elements
    assert site_elements(rewritten).count() == site_elements(raw).count()


def test_erasure_sorts_no_documents(spark, sf_dir):
    from trialmart.sources.tables import read_trial_records
    matches = spark.createDataFrame([(1, 1, 0, 0)], "request_id long, record_id long, site_pos int, contact_pos int")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = curation.erase_contacts(read_trial_records(spark, sf_dir), matches)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, previous)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_surrogate_keys_are_stable_and_distinct(spark):
    from pyspark.sql import functions as F
    from trialmart.operators.dimensional import surrogate_key
    df = spark.createDataFrame([(None, "Aspirin"), ("", "Aspirin"), ("DRUG", "Aspirin")],
                               "intervention_type string, intervention_name string")
    keys = [r.k for r in df.select(surrogate_key("intervention", ["intervention_type", "intervention_name"]).alias("k")).collect()]
    assert len(set(keys)) == 3
    again = [r.k for r in df.select(surrogate_key("intervention", ["intervention_type", "intervention_name"]).alias("k")).collect()]
    assert keys == again
    assert df.select(F.length(surrogate_key("x", ["intervention_name"]))).first()[0] == 64


def test_repeated_contacts_and_requests_match_once(spark, sf_dir):
    from trialmart.sources.tables import read_table, read_trial_records
    raw, requests = read_trial_records(spark, sf_dir), read_table(spark, sf_dir, "erasure_requests")
    once = curation.matching_contacts(raw, requests)
    twice = curation.matching_contacts(raw.unionAll(raw), requests.unionAll(requests))
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect())) == sorted(map(str, once.distinct().collect()))
    # Pairs are many more than contacts, so none are gathered after the join.
    assert not once._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate")
