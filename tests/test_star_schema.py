"""Star-schema models and reports over the source tables."""

from __future__ import annotations

from trialmart.plans import refresh, reports, star

def test_staging_has_51_columns(spark, sf_dir):
    from trialmart.plans.staging import staged_trial_records
    assert len(staged_trial_records(spark, sf_dir).columns) == 51


def test_fact_keeps_every_row(spark, sf_dir):
    from trialmart.sources.tables import read_trial_records
    assert star.build_fact_study(spark, sf_dir).count() == read_trial_records(spark, sf_dir).count()


def test_report_order(spark, sf_dir):
    rows = reports.report_top_conditions(spark, sf_dir).collect()
    assert [r.rnk for r in rows] == sorted(r.rnk for r in rows)
    rows = reports.report_trials_by_type_and_phase(spark, sf_dir).collect()
    keys = [(r.study_type, -r.trial_count) for r in rows]
    assert keys == sorted(keys)


def test_quality_gate_shape(spark, sf_dir):
    rows = refresh.run_quality_gate(spark, sf_dir).collect()
    assert len(rows) == 12
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_bridges_agree_with_their_dimensions(spark, sf_dir):
    from trialmart.plans.staging import staged_trial_records
    stg = staged_trial_records(spark, sf_dir)
    pairs = [
        (star.bridge_study_condition, star.dim_condition, ["condition_name"]),
        (star.bridge_study_intervention, star.dim_intervention, ["intervention_type", "intervention_name"]),
        (star.bridge_study_country, star.dim_country, ["country"]),
    ]
    for build_bridge, build_dim, keys in pairs:
        dim = build_dim(stg)
        filtered = build_bridge(stg)
        assert filtered.select(*keys).join(dim, keys, "left_anti").count() == 0
        joined = build_bridge(stg, dim=dim)
        assert sorted(map(tuple, filtered.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
