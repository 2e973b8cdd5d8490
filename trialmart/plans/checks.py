"""The declared data checks of the star schema, the quality gate and extra row rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.nested import path
from trialmart.operators.quality import (
    accepted_values_check, accepted_values_violations, counted_null_checks, not_null_checks,
    relationship_violations, relationships_check, union_checks, unique_check,
    unique_violations,
)
from trialmart.plans.staging import PARTIAL_DATE_FIELDS, stage_studies, staged_trial_records
from trialmart.plans.star import bridge_study_condition, dim_condition, dim_country, fact_study
from trialmart.sources.tables import read_trial_records

# Study types the registry defines; anything else (other case, padding, unknown) fails.
ACCEPTED_STUDY_TYPES = ["INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS"]

# Columns that must hold a value, by relation.
REQUIRED_COLUMNS = {
    "stg_study": ["nct_id", "overall_status"],
    "fact_study": ["nct_id"],
    "dim_condition": ["condition_name"],
    "dim_country": ["country"],
    "bridge_study_condition": ["nct_id"],
}

# NULLs per required column of each relation, as counted while it was published.
NullCounts = Mapping[str, Mapping[str, int]]


def not_null_column_checks(stg: DataFrame) -> list[DataFrame]:
    """The six declared not-null checks, staging first."""
    built = {"stg_study": stg, "fact_study": fact_study(stg), "dim_condition": dim_condition(stg), "dim_country": dim_country(stg),
             "bridge_study_condition": bridge_study_condition(stg)}
    return [check for name, table in built.items() for check in not_null_checks(table, name, REQUIRED_COLUMNS[name])]


def _required(table: Callable[[str], DataFrame], name: str, nulls: NullCounts) -> list[DataFrame]:
    """Not-null checks of a built table; it is scanned only if its NULLs were not counted before."""
    if nulls and name in nulls:
        return counted_null_checks(table(name).sparkSession, name, nulls[name])
    return not_null_checks(table(name), name, REQUIRED_COLUMNS[name])


def staging_layer_checks(table: Callable[[str], DataFrame], nulls: NullCounts | None = None) -> list[DataFrame]:
    """Checks of the staging layer; ``table`` gives a built table by name."""
    stg = table("stg_study")
    return [
        *_required(table, "stg_study", nulls),
        unique_check(stg, "stg_study", "nct_id"),
        accepted_values_check(stg, "stg_study", "study_type", ACCEPTED_STUDY_TYPES),
    ]


def intermediate_layer_checks(table: Callable[[str], DataFrame], nulls: NullCounts | None = None) -> list[DataFrame]:
    """Checks of the fact, the dimensions and the condition bridge."""
    keys = {"fact_study": "nct_id", "dim_condition": "condition_name", "dim_country": "country"}
    bridge = table("bridge_study_condition")
    return [
        *[check for name, key in keys.items() for check in (*_required(table, name, nulls), unique_check(table(name), name, key))],
        *_required(table, "bridge_study_condition", nulls),
        relationships_check(bridge, "bridge_study_condition", "nct_id", table("stg_study"), "nct_id"),
    ]


def quality_gate_checks(table: Callable[[str], DataFrame], nulls: NullCounts | None = None) -> DataFrame:
    """The twelve declared checks as one lazy DataFrame of check rows."""
    return union_checks([*staging_layer_checks(table, nulls), *intermediate_layer_checks(table, nulls)])


# Extra row rules beyond the declared checks: (name, violation predicate). A NULL
# operand makes the predicate NULL, which counts as no violation.
def row_rules():
    return [
        ("negative_duration", F.col("duration_days") < 0),
        ("completion_before_primary", F.col("completion_date") < F.col("primary_completion_date")),
        ("negative_enrollment", F.col("enrollment_count") < 0),
        ("results_without_post_date",
         (F.col("has_results") == F.lit(True)) & F.col("results_first_post_date").isNull()),
        ("unparsed_start_date", F.col("start_date").isNull() & F.col("_start_text").isNotNull()),
    ]


def row_rule_violations(raw: DataFrame) -> DataFrame:
    """Violations per rule over fact rows, in one aggregate pass."""
    staged = stage_studies(raw, keep=(path(PARTIAL_DATE_FIELDS["start_date"]).alias("_start_text"),))
    rules = row_rules()
    counts = fact_study(staged, keep=("_start_text",)).agg(
        *[F.count_if(rule).alias(name) for name, rule in rules])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)")


# Entry points over a source folder ------------------------------------------------

def check_not_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """relation, column_name, failures, passed for the six declared not-null columns."""
    checks = union_checks(not_null_column_checks(staged_trial_records(spark, folder)))
    return checks.select("relation", "column_name", "failures", "passed")


def check_unique_nct_id(spark: SparkSession, folder: str) -> DataFrame:
    return unique_violations(staged_trial_records(spark, folder), "nct_id")


def check_accepted_study_type(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_values_violations(staged_trial_records(spark, folder), "study_type", ACCEPTED_STUDY_TYPES)


def check_bridge_relationship(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_trial_records(spark, folder)
    return relationship_violations(bridge_study_condition(stg), "nct_id", stg, "nct_id")


def custom_predicate_checks(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(read_trial_records(spark, folder))
