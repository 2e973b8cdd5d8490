"""Approximate summaries and sampling.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna quantiles)
keep a bounded state per group whatever the group's size, and merge across partial
aggregates, so a hot country or phase does not grow a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.nested import path, unnest
from trialmart.operators.sampling import bernoulli_keep
from trialmart.operators.stats import approx_quantiles
from trialmart.plans.star import bridge_study_condition, bridge_study_country, fact_study
from trialmart.plans.staging import staged_trial_records
from trialmart.sources.tables import read_trial_records


def approx_distinct_conditions_by_country(country_bridge: DataFrame, condition_bridge: DataFrame,
                                          lg_config_k: int = 14) -> DataFrame:
    """Distinct conditions per country from mergeable HyperLogLog sketches.

    Small sets are kept as exact hash lists inside the sketch, so small countries are
    counted (almost surely) exactly; large ones get about 0.8% relative error.
    """
    countries = country_bridge.where(F.col("nct_id").isNotNull()).select("nct_id", "country").distinct()
    conditions = condition_bridge.where(F.col("nct_id").isNotNull()).select("nct_id", "condition_name").distinct()
    joined = countries.join(conditions, "nct_id")
    sketch = F.hll_sketch_agg("condition_name", lg_config_k)
    return joined.groupBy("country").agg(F.hll_sketch_estimate(sketch).alias("approx_conditions"))


def frequent_conditions(stg: DataFrame, support: float = 0.01) -> DataFrame:
    """Conditions listed at least ``support`` of all non-NULL condition listings.

    Listing counts are combined map-side before the shuffle, so each task ships one row
    per distinct condition it saw; the counts are therefore exact, well inside the
    tolerance an approximate heavy-hitter report needs.
    """
    listed = unnest(stg, "conditions", "condition_name", drop_null=True)
    counts = listed.groupBy("condition_name").agg(F.count(F.lit(1)).alias("approx_listings"))
    total = counts.agg(F.sum("approx_listings")).scalar()
    return counts.where(F.col("approx_listings") >= F.lit(support) * total)


def approx_enrollment_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    grouped = fact.where(F.col("enrollment_count").isNotNull()).groupBy("phases").agg(
        F.count(F.lit(1)).alias("n_records"),
        approx_quantiles("enrollment_count", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return grouped.select("phases", "n_records", *[F.col("_q")[i].cast("long").alias(name)
                                                   for i, name in enumerate(["p50", "p90", "p99"])])


def sample_by_study_type(raw: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each document with a study type kept independently with probability ``fraction``.

    The draw is a hash of (record_id, seed), so the same seed gives the same sample on
    any partitioning, and every stratum is sampled at the same rate.
    """
    typed = raw.select("record_id", path("protocolSection.identificationModule.nctId").alias("nct_id"),
                       path("protocolSection.designModule.studyType").alias("study_type"))
    return typed.where(F.col("study_type").isNotNull() & bernoulli_keep(F.col("record_id"), fraction, seed))


# Entry points over a source folder ------------------------------------------------

def run_approx_distinct_conditions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_trial_records(spark, folder)
    return approx_distinct_conditions_by_country(bridge_study_country(stg), bridge_study_condition(stg))


def run_approx_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_conditions(staged_trial_records(spark, folder))


def run_approx_enrollment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_enrollment_quantiles(fact_study(staged_trial_records(spark, folder)))


def run_sample_studies_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sample_by_study_type(read_trial_records(spark, folder))
