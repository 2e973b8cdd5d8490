"""Analytical reports over the star schema and the landed documents.

Each report is a function of DataFrames plus an entry point of ``(spark, folder)``.
Distinct counts are grouped aggregates that Spark plans in two shuffles (first on the
group and the counted key, then on the group), so a hot group such as the largest
sponsor or country is spread over many tasks before its final count.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmart.functions.dates import strip_space
from trialmart.functions.labels import normalize_name
from trialmart.operators.intervals import coverage_counts, merge_intervals
from trialmart.operators.nested import path, unnest, unnest_structs
from trialmart.operators.ranking import rank_desc, rank_desc_by_ranges, rank_desc_within
from trialmart.operators.stats import nearest_rank
from trialmart.plans.staging import DATE_FIELDS, stage_studies, staged_trial_records
from trialmart.plans.star import (
    CALENDAR_END_EXCLUSIVE, CALENDAR_START, bridge_study_condition, bridge_study_country,
    bridge_study_intervention, dim_date, fact_study,
)
from trialmart.sources.tables import read_trial_records

# Overall statuses that mean a study stopped early.
STOPPED_STATUSES = ["TERMINATED", "WITHDRAWN", "SUSPENDED"]


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact_study(staged_trial_records(spark, folder))


def _study_pairs(bridge: DataFrame, value: str) -> DataFrame:
    """Distinct (nct_id, value) pairs with a study id."""
    return bridge.where(F.col("nct_id").isNotNull()).select("nct_id", value).distinct()


# Status, sponsors, phases ----------------------------------------------------------

def trials_by_status(fact: DataFrame) -> DataFrame:
    return fact.groupBy("overall_status").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("nct_id").alias("n_studies"))


def top_sponsors(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = (fact.where(F.col("lead_sponsor_name").isNotNull())
              .groupBy("lead_sponsor_name").agg(F.countDistinct("nct_id").alias("n_studies")))
    return rank_desc(counts, "n_studies", "rnk", top=k).select("lead_sponsor_name", "n_studies", "rnk")


def enrollment_by_phase(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("enrollment_count").isNotNull()).groupBy("phases").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("enrollment_count").cast("long").alias("total_enrollment"),
        F.avg("enrollment_count").alias("mean_enrollment"),
        F.max("enrollment_count").alias("max_enrollment")))


def stopped_trials_by_reason(fact: DataFrame) -> DataFrame:
    stopped = fact.where(F.col("overall_status").isin(STOPPED_STATUSES))
    return (stopped.withColumn("reason", strip_space(F.col("why_stopped")))
            .groupBy("overall_status", "reason").agg(
                F.count(F.lit(1)).alias("n_records"), F.countDistinct("nct_id").alias("n_studies")))


def age_group_coverage(stg: DataFrame) -> DataFrame:
    groups = unnest(stg.where(F.col("nct_id").isNotNull()), "std_ages", "age_group",
                    keep=["nct_id"], drop_null=True)
    return groups.groupBy("age_group").agg(F.countDistinct("nct_id").alias("n_studies"))


def top_keywords(stg: DataFrame, k: int = 20) -> DataFrame:
    listed = unnest(stg, "keywords", "keyword", drop_null=True)
    counts = listed.groupBy("keyword").agg(F.count(F.lit(1)).alias("listings"))
    return rank_desc(counts, "listings", "rnk", top=k).select("keyword", "listings", "rnk")


# Time ------------------------------------------------------------------------------

def trials_by_start_quarter(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Studies per calendar quarter of their start date; dates outside the calendar
    form one group with NULL year and quarter. The calendar is a fixed 7,669-row table,
    so it is broadcast."""
    calendar = dim_date(spark).select("the_date", "year_key", "quarter_of_year")
    started = fact.where(F.col("start_date").isNotNull()).select("nct_id", "start_date")
    joined = started.join(F.broadcast(calendar), started["start_date"] == calendar["the_date"], "left")
    return joined.groupBy("year_key", "quarter_of_year").agg(F.count("nct_id").alias("trial_count"))


def _month_index(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def active_trials_per_month(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Distinct studies active in each calendar month, zero months included.

    A study row is active in month m when start <= last day of m and completion >= first
    day of m, i.e. m lies between the start and completion months. Each study's month
    intervals are merged, then coverage is counted with +1/-1 events over the months.
    """
    spans = (fact.where(F.col("nct_id").isNotNull() & F.col("start_date").isNotNull()
                        & F.col("completion_date").isNotNull()
                        & (F.col("start_date") <= F.col("completion_date")))
             .select("nct_id", _month_index(F.col("start_date")).alias("lo"),
                     _month_index(F.col("completion_date")).alias("hi")))
    first = CALENDAR_START.year * 12 + CALENDAR_START.month - 1
    last_date = CALENDAR_END_EXCLUSIVE - dt.timedelta(days=1)
    last = last_date.year * 12 + last_date.month - 1
    merged = merge_intervals(spans, "nct_id", "lo", "hi")
    counts = coverage_counts(spark, merged, "lo", "hi", first, last, "m", "active_studies")
    month_start = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return counts.select(month_start.alias("month_start"), "active_studies")


def results_reporting_lag(fact: DataFrame) -> DataFrame:
    lagged = (fact.where((F.col("has_results") == F.lit(True)) & F.col("completion_date").isNotNull()
                         & F.col("results_first_post_date").isNotNull())
              .select("lead_sponsor_class",
                      F.datediff("results_first_post_date", "completion_date").cast("long").alias("lag")))
    return lagged.groupBy("lead_sponsor_class").agg(
        F.count(F.lit(1)).alias("n_records"),
        nearest_rank("lag", 0.5).cast("long").alias("median_lag_days"),
        F.avg("lag").alias("mean_lag_days"))


def duration_timeline_by_start_year(fact: DataFrame) -> DataFrame:
    started = fact.where(F.col("start_date").isNotNull()).select(
        F.year("start_date").cast("int").alias("start_year"), "duration_days")
    return started.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count("duration_days").alias("with_duration"),
        F.avg("duration_days").alias("mean_duration_days"),
        nearest_rank("duration_days", 0.5).cast("long").alias("p50_days"),
        nearest_rank("duration_days", 0.9).cast("long").alias("p90_days"))


def condition_trend_by_year(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct studies per (condition, start year) with the previous year's figure."""
    years = (fact.where(F.col("nct_id").isNotNull() & F.col("start_date").isNotNull())
             .select("nct_id", F.year("start_date").cast("int").alias("start_year")).distinct())
    pairs = _study_pairs(bridge, "condition_name")
    counts = pairs.join(years, "nct_id").groupBy("condition_name", "start_year").agg(
        F.count(F.lit(1)).alias("n_studies"))
    by_year = Window.partitionBy("condition_name").orderBy("start_year")
    previous = F.when(F.lag("start_year").over(by_year) == F.col("start_year") - 1,
                      F.lag("n_studies").over(by_year)).otherwise(F.lit(0))
    return counts.select("condition_name", "start_year", "n_studies",
                         previous.cast("long").alias("prev_year_studies"))


def status_transitions(raw: DataFrame) -> DataFrame:
    """Changes of overall status between consecutive versions of each study."""
    versions = stage_studies(raw, keep=("record_id", "landed_at")).select(
        "nct_id", "record_id", "landed_at", "last_update_post_date", "overall_status")
    ordered = Window.partitionBy("nct_id").orderBy(
        F.asc_nulls_first("last_update_post_date"), "landed_at", "record_id")
    steps = (versions.where(F.col("nct_id").isNotNull())
             .select(F.lag("overall_status").over(ordered).alias("from_status"),
                     F.col("overall_status").alias("to_status"),
                     F.row_number().over(ordered).alias("_n")))
    changed = steps.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


# Conditions and interventions -----------------------------------------------------

def top_conditions_per_country(country_bridge: DataFrame, condition_bridge: DataFrame, k: int = 3) -> DataFrame:
    triples = _study_pairs(country_bridge, "country").join(_study_pairs(condition_bridge, "condition_name"), "nct_id")
    counts = triples.groupBy("country", "condition_name").agg(F.count(F.lit(1)).alias("n_studies"))
    return rank_desc_within(counts, ["country"], "n_studies", "rnk", top=k)


def top_interventions_by_type(bridge: DataFrame, k: int = 5) -> DataFrame:
    counts = bridge.groupBy("intervention_type", "intervention_name").agg(F.count("nct_id").alias("listings"))
    return rank_desc_within(counts, ["intervention_type"], "listings", "rnk", top=k)


def condition_cooccurrence(bridge: DataFrame) -> DataFrame:
    """Studies listing each unordered pair of different conditions together.

    The output is quadratic in the number of distinct conditions of one study, which is
    the definition of the report; pairs are formed per study id only.
    """
    pairs = _study_pairs(bridge, "condition_name")
    a = pairs.select("nct_id", F.col("condition_name").alias("condition_a"))
    b = pairs.select("nct_id", F.col("condition_name").alias("condition_b"))
    joined = a.join(b, "nct_id").where(F.col("condition_a") < F.col("condition_b"))
    return joined.groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("n_studies"))


def condition_variant_groups(bridge: DataFrame) -> DataFrame:
    """Spellings grouped by a normalised name (NFC, trimmed, single spaces, lower case).

    Listings are first counted per exact spelling, so the Python normaliser only sees
    the distinct spellings.
    """
    spellings = bridge.groupBy("condition_name").agg(F.count(F.lit(1)).alias("listings"))
    normalised = spellings.withColumn("normalized_name", normalize_name(F.col("condition_name")))
    return normalised.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("condition_name")).alias("variants"),
        F.sum("listings").cast("long").alias("listings"))


def completion_rate_by_intervention(fact: DataFrame, bridge: DataFrame,
                                    key: str = "intervention_name") -> DataFrame:
    """Share of the studies using each intervention ``key`` (name or type) that completed."""
    uses = _study_pairs(bridge, key)
    completed = (fact.where(F.col("nct_id").isNotNull()).groupBy("nct_id")
                 .agg(F.max(F.coalesce(F.col("overall_status") == "COMPLETED", F.lit(False)).cast("int"))
                      .alias("_completed")))
    per_key = uses.join(completed, "nct_id", "left").groupBy(key).agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.sum(F.coalesce("_completed", F.lit(0))).cast("long").alias("n_completed"))
    rated = per_key.withColumn("completion_rate", F.col("n_completed") / F.col("n_studies"))
    return rank_desc_by_ranges(rated, "completion_rate", "rnk").select(
        key, "n_studies", "n_completed", "completion_rate", "rnk")


# Sites and countries ---------------------------------------------------------------

def site_elements(raw: DataFrame, position: bool = False) -> DataFrame:
    """One row per location element of every document: record_id, nct_id, site fields."""
    docs = raw.select("record_id", path("protocolSection.identificationModule.nctId").alias("nct_id"),
                      path("protocolSection.contactsLocationsModule.locations").alias("locations"))
    fields = {"facility": "facility", "status": "status", "city": "city", "country": "country", "lat": "geoPoint.lat", "lon": "geoPoint.lon"}
    return unnest_structs(docs, "locations", fields, keep=["record_id", "nct_id"], position="site_pos" if position else None)


def studies_by_country_count(country_bridge: DataFrame) -> DataFrame:
    per_study = (country_bridge.where(F.col("nct_id").isNotNull()).groupBy("nct_id")
                 .agg(F.countDistinct("country").alias("n_countries")))
    return per_study.groupBy("n_countries").agg(F.count(F.lit(1)).alias("n_studies"))


def sites_by_country_and_status(raw: DataFrame) -> DataFrame:
    return site_elements(raw).groupBy("country", "status").agg(F.count(F.lit(1)).alias("sites"))


def site_grid_density(raw: DataFrame) -> DataFrame:
    located = site_elements(raw).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.select(F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"),
                           "nct_id")
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("sites"),
                                                 F.countDistinct("nct_id").alias("studies")))


EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sites_within_radius(raw: DataFrame, lat0: float, lon0: float, radius_km: float) -> DataFrame:
    """Site listings within ``radius_km`` of (lat0, lon0), inclusive.

    A latitude band (exact bound: one degree of latitude is the same length everywhere)
    discards far sites cheaply before the exact haversine distance.
    """
    band = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    located = site_elements(raw, position=True).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = located.where(F.col("lat").between(lat0 - band, lat0 + band))
    measured = near.withColumn("distance_km", haversine_km(F.lit(lat0), F.lit(lon0), F.col("lat"), F.col("lon")))
    return measured.where(F.col("distance_km") <= radius_km).select(
        "record_id", "site_pos", "nct_id", "facility", "country", "distance_km")


def build_dim_site(raw: DataFrame) -> DataFrame:
    sites = site_elements(raw).where(F.col("facility").isNotNull())
    return sites.groupBy("facility", "city", "country").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("n_elements"), F.countDistinct("nct_id").alias("n_studies"))


# Documents -------------------------------------------------------------------------

def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Studies landed more than once. Versions are compared by a SHA-256 digest of the
    whole document, so only 32 bytes per document are shuffled."""
    digest = F.sha2(F.to_json(F.struct("protocolSection", "hasResults")), 256)
    docs = raw.select(path("protocolSection.identificationModule.nctId").alias("nct_id"), "landed_at",
                      digest.alias("_version")).where(F.col("nct_id").isNotNull())
    return (docs.groupBy("nct_id").agg(
        F.count(F.lit(1)).alias("n_documents"), F.countDistinct("_version").alias("n_versions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
        .where(F.col("n_documents") >= 2))


def date_quality_profile(raw: DataFrame) -> DataFrame:
    """How each of the nine parsed date fields parses, in one aggregate pass."""
    staged = stage_studies(raw, keep=tuple(path(p).alias(f"_text_{n}") for n, p in DATE_FIELDS.items()))
    aggs = []
    for name in DATE_FIELDS:
        text, parsed = F.col(f"_text_{name}"), F.col(name)
        aggs += [F.count_if(text.isNull()).alias(f"{name}__missing"),
                 F.count_if(parsed.isNotNull()).alias(f"{name}__parsed"),
                 F.count_if(F.length(text) == 7).alias(f"{name}__month_only"),
                 F.count_if(text.isNotNull() & parsed.isNull()).alias(f"{name}__unparsed")]
    counts = staged.agg(*aggs)
    parts = ", ".join(f"'{n}', `{n}__missing`, `{n}__parsed`, `{n}__month_only`, `{n}__unparsed`"
                      for n in DATE_FIELDS)
    return counts.selectExpr(f"stack({len(DATE_FIELDS)}, {parts}) as (field, missing, parsed, month_only, unparsed)")


def enrollment_by_country(raw: DataFrame) -> DataFrame:
    """Per site country: distinct studies and the summed enrollment of their current
    documents (newest version per study), so re-landed documents are not counted twice.

    The study-country pairs are distinct before the join, and the join is on the study
    id, so a country holding a third of all sites adds no hot join key.
    """
    from trialmart.plans.curation import current_documents
    current = stage_studies(current_documents(raw).drop("n_documents"))
    pairs = bridge_study_country(current).where(F.col("nct_id").isNotNull())
    enrollment = current.select("nct_id", "enrollment_count")
    return (pairs.join(enrollment, "nct_id").groupBy("country").agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.count("enrollment_count").alias("with_enrollment"),
        F.sum("enrollment_count").cast("long").alias("total_enrollment")))


# Entry points over a source folder ------------------------------------------------

def run_trials_by_status(spark, folder):
    return trials_by_status(_fact(spark, folder))


def run_top_sponsors(spark, folder):
    return top_sponsors(_fact(spark, folder))


def run_trials_by_start_quarter(spark, folder):
    return trials_by_start_quarter(spark, _fact(spark, folder))


def run_active_trials_per_month(spark, folder):
    return active_trials_per_month(spark, _fact(spark, folder))


def run_enrollment_by_phase(spark, folder):
    return enrollment_by_phase(_fact(spark, folder))


def run_top_conditions_per_country(spark, folder):
    stg = staged_trial_records(spark, folder)
    return top_conditions_per_country(bridge_study_country(stg), bridge_study_condition(stg))


def run_top_interventions_by_type(spark, folder):
    return top_interventions_by_type(bridge_study_intervention(staged_trial_records(spark, folder)))


def run_condition_cooccurrence(spark, folder):
    return condition_cooccurrence(bridge_study_condition(staged_trial_records(spark, folder)))


def run_condition_variant_groups(spark, folder):
    return condition_variant_groups(bridge_study_condition(staged_trial_records(spark, folder)))


def run_results_reporting_lag(spark, folder):
    return results_reporting_lag(_fact(spark, folder))


def run_studies_by_country_count(spark, folder):
    return studies_by_country_count(bridge_study_country(staged_trial_records(spark, folder)))


def run_sites_by_country_and_status(spark, folder):
    return sites_by_country_and_status(read_trial_records(spark, folder))


def run_site_grid_density(spark, folder):
    return site_grid_density(read_trial_records(spark, folder))


# Default search point and radius of the registered proximity report.
DEFAULT_CENTER = (45.0, 90.0)
DEFAULT_RADIUS_KM = 500.0


def run_sites_within_radius(spark, folder):
    return sites_within_radius(read_trial_records(spark, folder), *DEFAULT_CENTER, DEFAULT_RADIUS_KM)


def run_status_transitions(spark, folder):
    return status_transitions(read_trial_records(spark, folder))


def run_condition_trend_by_year(spark, folder):
    stg = staged_trial_records(spark, folder)
    return condition_trend_by_year(fact_study(stg), bridge_study_condition(stg))


def run_top_keywords(spark, folder):
    return top_keywords(staged_trial_records(spark, folder))


def run_age_group_coverage(spark, folder):
    return age_group_coverage(staged_trial_records(spark, folder))


def run_stopped_trials_by_reason(spark, folder):
    return stopped_trials_by_reason(_fact(spark, folder))


def run_duplicate_record_report(spark, folder):
    return duplicate_record_report(read_trial_records(spark, folder))


def run_completion_rate_by_intervention(spark, folder):
    stg = staged_trial_records(spark, folder)
    return completion_rate_by_intervention(fact_study(stg), bridge_study_intervention(stg))


def run_completion_rate_by_intervention_type(spark, folder):
    stg = staged_trial_records(spark, folder)
    return completion_rate_by_intervention(fact_study(stg), bridge_study_intervention(stg), "intervention_type")


def run_duration_timeline_by_start_year(spark, folder):
    return duration_timeline_by_start_year(_fact(spark, folder))


def run_build_dim_site(spark, folder):
    return build_dim_site(read_trial_records(spark, folder))


def run_enrollment_by_country(spark, folder):
    return enrollment_by_country(read_trial_records(spark, folder))


def run_date_quality_profile(spark, folder):
    return date_quality_profile(read_trial_records(spark, folder))
