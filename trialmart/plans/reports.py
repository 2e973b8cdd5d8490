"""The three published reports (marts) over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.labels import percent_half_up
from trialmart.operators.ranking import rank_desc
from trialmart.plans.staging import staged_trial_records
from trialmart.plans.star import bridge_study_condition, bridge_study_country, fact_study
from trialmart.sources.sinks import export_csv, publish_and_read, warehouse_root

REPORT_ORDER = {
    "trials_by_type_and_phase": ["study_type", "phases", "trial_count"],
    "top_conditions": ["rnk", "condition_name", "trial_count"],
    "trials_by_country": ["country", "trial_count", "rnk", "pct_of_total"],
}


def trials_by_type_and_phase(fact: DataFrame) -> DataFrame:
    """Studies per (type, phase label); NULL types dropped, NULL phases kept as a group.

    Rows are counted by non-NULL nct_id, so repeated documents count each time.
    Sorted by type, then count descending (phase label as the final tie-break).
    """
    return (fact.where(F.col("study_type").isNotNull())
            .groupBy("study_type", "phases")
            .agg(F.count("nct_id").alias("trial_count"))
            .orderBy(F.asc("study_type"), F.desc("trial_count"), F.asc_nulls_first("phases")))


def top_conditions(bridge: DataFrame, k: int = 10) -> DataFrame:
    """Conditions ranked by listings (a study listing one twice counts twice), top k with ties."""
    counts = bridge.groupBy("condition_name").agg(F.count("nct_id").alias("trial_count"))
    ranked = rank_desc(counts, "trial_count", "rnk", top=k)
    return ranked.select("rnk", "condition_name", "trial_count").orderBy("rnk", "condition_name")


def trials_by_country(bridge: DataFrame) -> DataFrame:
    """Every country ranked by study-country pairs, with its share of all pairs."""
    counts = bridge.groupBy("country").agg(F.count("nct_id").alias("trial_count"))
    ranked = rank_desc(counts, "trial_count", "rnk", total_col="_total")
    return (ranked.select("country", "trial_count", "rnk",
                          percent_half_up(F.col("trial_count"), F.col("_total")).alias("pct_of_total"))
            .orderBy("rnk", "country"))


def report_order(name: str) -> list:
    """Row order of each report: its sort keys, then the group key as the last tie-break."""
    return {
        "trials_by_type_and_phase": [F.asc_nulls_first("study_type"), F.desc("trial_count"),
                                     F.asc_nulls_first("phases")],
        "top_conditions": [F.asc("rnk"), F.asc_nulls_first("condition_name")],
        "trials_by_country": [F.asc("rnk"), F.asc_nulls_first("country")],
    }[name]


def publish_and_export(report: DataFrame, name: str) -> DataFrame:
    """Publish a report in the marts layer, export it as one CSV file, return it in order."""
    spark = report.sparkSession
    stored = publish_and_read(report, "marts", name)
    export_csv(stored.select(*REPORT_ORDER[name]), f"{warehouse_root(spark)}/exports/{name}", report_order(name))
    return stored.select(*REPORT_ORDER[name]).orderBy(*report_order(name))


def report_trials_by_type_and_phase(spark: SparkSession, folder: str) -> DataFrame:
    report = trials_by_type_and_phase(fact_study(staged_trial_records(spark, folder)))
    return publish_and_export(report, "trials_by_type_and_phase")


def report_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    report = top_conditions(bridge_study_condition(staged_trial_records(spark, folder)))
    return publish_and_export(report, "top_conditions")


def report_trials_by_country(spark: SparkSession, folder: str) -> DataFrame:
    report = trials_by_country(bridge_study_country(staged_trial_records(spark, folder)))
    return publish_and_export(report, "trials_by_country")
