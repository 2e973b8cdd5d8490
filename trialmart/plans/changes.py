"""What changed between the versions of each study, and which studies owe results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmart.plans.curation import current_documents
from trialmart.plans.staging import ARRAY_COLUMNS, STAGING_COLUMN_NAMES, stage_studies
from trialmart.sources.tables import read_trial_records

# By law, results are due a year after the primary completion of a regulated interventional study.
MONTHS_TO_RESULTS = 12
EXEMPT_PHASES = ["PHASE1", "EARLY_PHASE1"]

_LISTS = "array<string>"


def study_changes(raw: DataFrame) -> DataFrame:
    """One row per version and staged column that differs from the study's version before.

    Single values are given as text, old and new. For lists the elements that only one version has are counted, with
    repeats; a list that changed its order alone has none. Documents without a study id are left out.
    """
    values = [c for c in STAGING_COLUMN_NAMES if c != "nct_id"]
    staged = stage_studies(raw, keep=("record_id", "landed_at")).where("nct_id IS NOT NULL")
    by_version = Window.partitionBy("nct_id").orderBy(F.asc_nulls_first("last_update_post_date"), "landed_at", "record_id")
    pairs = (staged.select("nct_id", "record_id", F.struct(*values).alias("new"), F.lag(F.struct(*values)).over(by_version).alias("old"))
             .where("old IS NOT NULL AND NOT new <=> old"))

    def entry(name: str):
        new, old, is_list = F.col(f"new.{name}"), F.col(f"old.{name}"), name in ARRAY_COLUMNS
        text = lambda value: F.lit(None).cast("string") if is_list else value.cast("string")
        # Elements as JSON, in which a missing one and one without any value differ.
        elements = lambda value: F.transform(F.coalesce(value, F.array()), lambda e: F.to_json(F.array(e))) if is_list else F.lit(None).cast(_LISTS)
        fields = {"column_name": F.lit(name), "old_value": text(old), "new_value": text(new), "old_list": elements(old), "new_list": elements(new)}
        return F.when(~new.eqNullSafe(old), F.struct(*[column.alias(alias) for alias, column in fields.items()]))
    changed = pairs.select("nct_id", "record_id", F.explode(F.array_compact(F.array(*map(entry, values)))).alias("c")).select("nct_id", "record_id", "c.*")

    single = changed.where("new_list IS NULL").select("nct_id", "record_id", "column_name", "old_value", "new_value",
                                                      F.lit(None).cast("long").alias("added"), F.lit(None).cast("long").alias("removed"))
    sign = lambda elements, by: F.transform(elements, lambda e: F.struct(e.alias("element"), F.lit(by).alias("by")))
    key = ["nct_id", "record_id", "column_name"]
    # Kept with no element too: an empty list instead of a missing one is a change.
    listed = (changed.where("new_list IS NOT NULL").select(*key, F.explode_outer(F.concat(sign(F.col("new_list"), 1), sign(F.col("old_list"), -1))).alias("e"))
              .groupBy(*key, "e.element").agg(F.coalesce(F.sum("e.by"), F.lit(0)).alias("more"))
              .groupBy(*key).agg(F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed")))
    nothing = F.lit(None).cast("string")
    return single.unionByName(listed.select(*key, nothing.alias("old_value"), nothing.alias("new_value"), "added", "removed"))


def overdue_results(raw: DataFrame) -> DataFrame:
    """Studies whose results were due before the day on which the last document landed, and aren't posted.

    Each study counts by its current version. Withdrawn studies and early phases owe no results.
    """
    today = F.date_from_unix_date(F.floor(F.lit(raw.agg(F.max(F.unix_seconds("landed_at"))).first()[0]) / 86400).cast("int"))
    owes = ((F.col("study_type") == "INTERVENTIONAL") & (F.col("is_fda_regulated_drug") | F.col("is_fda_regulated_device"))
            & (F.col("primary_completion_date_type") == "ACTUAL")
            & ~F.coalesce(F.col("overall_status") == "WITHDRAWN", F.lit(False)) & ~F.coalesce(F.col("phases").isin(EXEMPT_PHASES), F.lit(False)))
    missing = ~F.coalesce("has_results", F.lit(False)) & F.col("results_first_post_date").isNull()
    due = stage_studies(current_documents(raw)).where(owes & missing).withColumn("due_date", F.add_months("primary_completion_date", MONTHS_TO_RESULTS))
    return due.select("nct_id", "lead_sponsor_name", "due_date", F.datediff(today, "due_date").cast("long").alias("days_overdue")).where("days_overdue > 0")


# Entry points over a source folder ------------------------------------------------

def list_study_changes(spark: SparkSession, folder: str) -> DataFrame:
    return study_changes(read_trial_records(spark, folder))


def list_overdue_results(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_results(read_trial_records(spark, folder))
