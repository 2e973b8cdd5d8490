"""Data checks on tables with a planted number of faults (all values are made up)."""

from __future__ import annotations

import pytest

from trialmart.operators.quality import QualityGateError, run_checks
from trialmart.plans.checks import REQUIRED_COLUMNS, quality_gate_checks
from trialmart.session import new_run_dir
from trialmart.sources.sinks import publish_counting_nulls

TABLES = {
    "stg_study": ("nct_id string, overall_status string, study_type string", [
        ("A", "DONE", "INTERVENTIONAL"), ("A", None, "interventional"), ("B", None, "odd"), ("B", "DONE", "odd"), (None, "DONE", None)]),
    "fact_study": ("nct_id string", [("A",), ("A",), ("A",), (None,), (None,)]),
    "dim_condition": ("condition_name string", [("x",), ("x",), ("y",), ("y",), (None,)]),
    "dim_country": ("country string", [("France",), ("Spain",)]),
    "bridge_study_condition": ("nct_id string", [("A",), ("C",), ("C",), (None,)]),
}

FAILURES = {
    ("stg_study", "nct_id", "not_null"): 1, ("stg_study", "overall_status", "not_null"): 2, ("stg_study", "nct_id", "unique"): 2,
    ("stg_study", "study_type", "accepted_values"): 2, ("fact_study", "nct_id", "not_null"): 2, ("fact_study", "nct_id", "unique"): 1,
    ("dim_condition", "condition_name", "not_null"): 1, ("dim_condition", "condition_name", "unique"): 2,
    ("dim_country", "country", "not_null"): 0, ("dim_country", "country", "unique"): 0,
    ("bridge_study_condition", "nct_id", "not_null"): 1, ("bridge_study_condition", "nct_id", "relationships"): 2,
}


def test_every_check_counts_its_planted_faults_and_the_gate_raises(spark):
    table = lambda name: spark.createDataFrame(TABLES[name][1], TABLES[name][0])
    with pytest.raises(QualityGateError) as failure:
        run_checks(quality_gate_checks(table))
    found = {(r.relation, r.column_name, r.test_name): r.failures for r in failure.value.rows}
    assert found == FAILURES
    assert all(r.passed == (r.failures == 0) for r in failure.value.rows)


def test_nulls_counted_while_writing_equal_those_of_a_scan(spark):
    root = new_run_dir(spark, "null-counts")
    table = lambda name: spark.createDataFrame(TABLES[name][1], TABLES[name][0])
    nulls = {name: publish_counting_nulls(table(name).repartition(3), "null_counts", name, columns, root) for name, columns in REQUIRED_COLUMNS.items()}
    assert nulls == {name: {c: FAILURES[name, c, "not_null"] for c in columns} for name, columns in REQUIRED_COLUMNS.items()}
    rows = run_checks(quality_gate_checks(lambda name: spark.table(f"null_counts.{name}"), nulls), raise_on_failure=False).rows
    assert {(r.relation, r.column_name, r.test_name): r.failures for r in rows} == FAILURES
    assert publish_counting_nulls(table("fact_study").limit(0), "null_counts", "empty", ["nct_id"], root) == {"nct_id": 0}
