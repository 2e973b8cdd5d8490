"""Physical plans: pruned scans, pushed filters, group limits, no Python in the core
models, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

from trialmart.plans import reports, star
from trialmart.plans.staging import staged_trial_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_conditions_plan(spark, sf_dir):
    stg = staged_trial_records(spark, sf_dir)
    df = reports.top_conditions(star.bridge_study_condition(stg))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    assert "briefTitle" not in plan and "locations" not in plan
    assert "PushedFilters: [IsNotNull(protocolSection.conditionsModule.conditions)]" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_site_scans_read_only_the_fields_in_use(spark, sf_dir):
    from trialmart.plans import analytics, curation, network
    from trialmart.sources.tables import read_trial_records
    raw = read_trial_records(spark, sf_dir)
    scanned = lambda df: df._jdf.queryExecution().sparkPlan().collectLeaves().head().schema().simpleString()
    assert scanned(network.sponsor_site_graph(raw)[2]) == (
        "struct<protocolSection:struct<sponsorCollaboratorsModule:struct<leadSponsor:struct<name:string>>,"
        "contactsLocationsModule:struct<locations:array<struct<facility:string,city:string,country:string>>>>>")
    for df, unused in ((analytics.site_elements(raw), "contacts"), (curation.contact_elements(raw), "geoPoint"),
                       (star.dim_intervention(staged_trial_records(spark, sf_dir)), "description")):
        assert f"{unused}:" not in scanned(df)


def test_core_models_stay_in_the_jvm(spark, sf_dir):
    stg = staged_trial_records(spark, sf_dir)
    for df in (star.fact_study(stg), star.bridge_study_country(stg), reports.trials_by_country(star.bridge_study_country(stg))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        stg = staged_trial_records(spark, sf_dir)
        results.append(sorted(tuple(r) for r in reports.trials_by_country(star.bridge_study_country(stg)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_small_lookups_are_broadcast(spark, sf_dir):
    from trialmart.plans import analytics, curation
    for df in (curation.run_find_person_contacts(spark, sf_dir), analytics.run_trials_by_start_quarter(spark, sf_dir),
               curation.run_unmatched_site_countries(spark, sf_dir)):
        df.collect()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
