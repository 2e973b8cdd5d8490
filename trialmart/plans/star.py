"""The star schema: study fact, calendar, dimensions and bridges.

Every model is a pure function from DataFrames to a DataFrame; nothing is computed until
an action (a check, a publish or an export) runs. Dimensions are distinct aggregates,
so a hot value (one country holding a third of all sites) collapses in the map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.dates import calendar_columns, days_between
from trialmart.operators.dimensional import array_dimension, bridge, dimension, struct_array_dimension
from trialmart.plans.staging import ARRAY_COLUMNS, STAGING_COLUMN_NAMES, staged_trial_records
from trialmart.sources.sinks import publish_and_read

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END_EXCLUSIVE = dt.date(2030, 12, 31)

FACT_COLUMNS = [c for c in STAGING_COLUMN_NAMES if c not in ARRAY_COLUMNS] + ["duration_days"]


def fact_study(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staging without its five arrays, plus the signed duration start -> completion in days.

    ``keep`` carries extra columns of ``stg`` along in front.
    """
    kept = [c for c in STAGING_COLUMN_NAMES if c not in ARRAY_COLUMNS]
    return stg.select(*keep, *kept, days_between(F.col("start_date"), F.col("completion_date")).alias("duration_days"))


def date_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date, name: str = "the_date") -> DataFrame:
    """One row per day in ``[start, end_exclusive)``, generated in parallel."""
    days = (end_exclusive - start).days
    spine = spark.range(0, days, 1, numPartitions=max(1, min(8, days // 1000 + 1)))
    return spine.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end_exclusive: dt.date = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per day in ``[start, end_exclusive)`` with 28 calendar attributes."""
    return date_spine(spark, start, end_exclusive, "d").select(*calendar_columns(F.col("d")))


def dim_study_type(stg: DataFrame) -> DataFrame:
    return dimension(stg, ["study_type"])


def dim_condition(stg: DataFrame) -> DataFrame:
    return array_dimension(stg, "conditions", "condition_name")


def dim_intervention(stg: DataFrame) -> DataFrame:
    """Distinct (type, name) pairs with a name; the type may be NULL."""
    return struct_array_dimension(stg, "interventions",
                                  {"intervention_type": "type", "intervention_name": "name"},
                                  required=["intervention_name"])


def dim_country(stg: DataFrame) -> DataFrame:
    return struct_array_dimension(stg, "locations", {"country": "country"}, required=["country"])


def bridge_study_condition(stg: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """(nct_id, condition_name) per listed condition, repeats kept."""
    return bridge(stg, "nct_id", "conditions", alias="condition_name", dim=dim)


def bridge_study_intervention(stg: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """(nct_id, type, name) per listed intervention having both, repeats kept."""
    return bridge(stg, "nct_id", "interventions",
                  fields={"intervention_type": "type", "intervention_name": "name"}, dim=dim)


def bridge_study_country(stg: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Distinct (nct_id, country) pairs over all sites with a country.

    Countries are de-duplicated inside each document before unnesting, so a study with
    hundreds of sites in one country contributes one row to the shuffle.
    """
    per_doc = stg.select("nct_id", F.array_distinct(F.col("locations.country")).alias("_countries"))
    return bridge(per_doc, "nct_id", "_countries", alias="country", dim=dim, distinct=True)


# Entry points over a source folder ------------------------------------------------

def build_fact_study(spark: SparkSession, folder: str) -> DataFrame:
    """The study fact, published as ``intermediate.fact_study``."""
    return publish_and_read(fact_study(staged_trial_records(spark, folder)), "intermediate", "fact_study")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar does not depend on the study data; ``folder`` is accepted for symmetry."""
    return dim_date(spark)


def build_dim_study_type(spark: SparkSession, folder: str) -> DataFrame:
    return dim_study_type(staged_trial_records(spark, folder))


def build_dim_condition(spark: SparkSession, folder: str) -> DataFrame:
    """The condition dimension, published as ``intermediate.dim_condition``."""
    return publish_and_read(dim_condition(staged_trial_records(spark, folder)), "intermediate", "dim_condition")


def build_dim_intervention(spark: SparkSession, folder: str) -> DataFrame:
    return dim_intervention(staged_trial_records(spark, folder))


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return dim_country(staged_trial_records(spark, folder))


def build_bridge_study_condition(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_study_condition(staged_trial_records(spark, folder))


def build_bridge_study_intervention(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_study_intervention(staged_trial_records(spark, folder))


def build_bridge_study_country(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_study_country(staged_trial_records(spark, folder))
