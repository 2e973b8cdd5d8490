"""The history of each study: what its current version said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmart.operators.nested import path
from trialmart.plans.curation import NCT_ID, version_order
from trialmart.session import cut_lineage
from trialmart.sources.sinks import publish_and_read
from trialmart.sources.tables import read_trial_records

# Columns that start a new span when they change, with their source paths.
TRACKED = {
    "overall_status": "protocolSection.statusModule.overallStatus",
    "enrollment_count": "protocolSection.designModule.enrollmentInfo.count",
    "has_results": "hasResults",
}


def study_history(raw: DataFrame) -> DataFrame:
    """One row per study and longest span over which the tracked values stay the same.

    At any time the newest version landed so far is current, so an old one that lands late changes
    nothing. ``valid_to`` is null for the last span. Documents without a study id are left out.

    Windows run within a study's days, and once over its days, whose newest versions are found by
    a hash aggregate first. So a study with very many documents doesn't end up in one task.
    """
    versions = raw.select(path(NCT_ID).alias("nct_id"), "landed_at", F.date_trunc("day", "landed_at").alias("day"),
                          F.struct(version_order(raw).alias("version"), F.struct(*[path(source).alias(name) for name, source in TRACKED.items()]).alias("values")).alias("newest"))
    moments = cut_lineage(versions.where("nct_id IS NOT NULL").groupBy("nct_id", "day", "landed_at").agg(F.max("newest").alias("newest")))

    days = Window.partitionBy("nct_id").orderBy("day")
    earlier = (moments.groupBy("nct_id", "day").agg(F.max("newest").alias("newest"))
               .select("nct_id", "day", F.max("newest").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")))
    in_day = Window.partitionBy("nct_id", "day").orderBy("landed_at")
    current = (moments.join(earlier, ["nct_id", "day"])
               .withColumn("now", F.greatest("earlier", F.max("newest").over(in_day)))
               .withColumn("before", F.coalesce(F.lag("now").over(in_day), "earlier")))
    changed = F.col("before").isNull() | ~F.col("now.values").eqNullSafe(F.col("before.values"))
    starts = cut_lineage(current.where(changed).select("nct_id", "day", F.col("landed_at").alias("valid_from"), "now.values.*"))

    later = (starts.groupBy("nct_id", "day").agg(F.min("valid_from").alias("first"))
             .select("nct_id", "day", F.lead("first").over(days).alias("next_day")))
    return (starts.join(later, ["nct_id", "day"])
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(Window.partitionBy("nct_id", "day").orderBy("valid_from")), "next_day"))
            .select("nct_id", "valid_from", "valid_to", *TRACKED))


def build_study_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all studies, published as ``intermediate.study_history``."""
    return publish_and_read(study_history(read_trial_records(spark, folder)), "intermediate", "study_history")
