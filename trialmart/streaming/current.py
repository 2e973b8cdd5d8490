"""The study fact and its bridges over each study's current version, kept up to date as documents land.

Studies are dealt into buckets by their id. A batch finds the studies that it has a newer version of, for which it
reads only the buckets they are in, and writes their rows of the fact and every bridge into a folder of its own,

    <root>/model/<batch>/<table>/bucket=<n>/

It writes no other study again: readers take each study from the newest complete folder that has it. The last thing written is how the counts of the
reports change (``report_changes``), so a folder that has it is complete, and reports never read studies again. A batch
that is run again after a stop finds its folder complete and changes nothing, or replaces an incomplete one.

``merge_batches`` writes all buckets into one folder while the stream goes on. Readers take either the merged
folder or the ones it replaces.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialmart.functions.labels import percent_half_up
from trialmart.operators.nested import path
from trialmart.operators.ranking import rank_desc
from trialmart.plans import star
from trialmart.plans.curation import NCT_ID, version_order
from trialmart.plans.staging import stage_studies
from trialmart.session import new_run_dir
from trialmart.sources.schemas import raw_record_schema
from trialmart.sources.storage import is_complete, list_dirs, remove_dir
from trialmart.streaming.landed import landed_stream, run_until_caught_up

# Buckets of study ids: one for every 128 MB of the fact table, say. A root keeps the number that it was begun with.
BUCKETS = 16
# Batches after which a long-running stream merges its folders.
MERGE_EVERY = 50

# A study's current version is the one for which these are largest, null first.
VERSION = ("last_update_post_date", "landed_at", "record_id")
FACT = "fact_study"
MODELS = {
    FACT: lambda stg: star.fact_study(stg, keep=VERSION[1:]),
    "bridge_study_condition": star.bridge_study_condition,
    "bridge_study_intervention": star.bridge_study_intervention,
    "bridge_study_country": star.bridge_study_country,
}
CHANGES = "report_changes"
MERGED = "-merged"


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that make up the tables, oldest first: the last merged one and those of later batches."""
    names = sorted(name for name in list_dirs(spark, f"{root}/model") if is_complete(spark, f"{root}/model/{name}/{CHANGES}"))
    merged = [i for i, name in enumerate(names) if name.endswith(MERGED)]
    return names[merged[-1]:] if merged else names


def _stored(spark: SparkSession, root: str, table: str, folders: list[str], buckets: set[str] | None) -> DataFrame:
    """The rows of ``folders`` as they were written, with the number of their batch in ``_batch``."""
    paths = [f"{root}/model/{folder}/{table}/{bucket}" for folder in folders for bucket in list_dirs(spark, f"{root}/model/{folder}/{table}")
             if bucket.startswith("bucket=") and (buckets is None or bucket in buckets)]
    if not paths:
        return spark.createDataFrame([], _schemas(spark)[table]).withColumn("_batch", F.lit(0).cast("long"))
    folder = F.substring_index("_metadata.file_path", "/model/", -1)
    return spark.read.schema(_schemas(spark)[table]).parquet(*paths).select("*", F.substring(folder, 1, len(_name(0))).cast("long").alias("_batch"))


def _read(spark: SparkSession, root: str, table: str, folders: list[str], buckets: set[str] | None = None) -> DataFrame:
    """A table as of ``folders``, oldest first, whole or only some of its buckets (``bucket=<n>``)."""
    rows = _stored(spark, root, table, folders, buckets)
    if len(folders) > 1:
        # A study has a row in the fact table of every folder that it is in, though its bridges may be empty.
        newer = _stored(spark, root, FACT, folders[1:], buckets).select(F.col("nct_id").alias("_study"), F.col("_batch").alias("_newer"))
        rows = rows.join(newer, (F.col("nct_id") == F.col("_study")) & (F.col("_newer") > F.col("_batch")), "left_anti")
    return rows.drop("_batch")


@cache
def _schemas(spark: SparkSession) -> dict[str, StructType]:
    staged = stage_studies(spark.createDataFrame([], raw_record_schema()), keep=VERSION[1:])
    return {name: model(staged).schema for name, model in MODELS.items()}


def _bucket(study: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(study), F.lit(buckets)).cast("int").alias("bucket")


def _write(table: DataFrame, location: str, buckets: int) -> None:
    """Files of each bucket: one, or several if it is large, so that all tasks can write."""
    table.select("*", _bucket(F.col("nct_id"), buckets)).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(location)


def _staged(documents: DataFrame) -> DataFrame:
    """Staged studies with what the tables take from them, before any join: whole sites would be most of what is moved and written."""
    fields = lambda array, *names: F.arrays_zip(*[F.col(array).getField(name).alias(name) for name in names]).alias(array)
    return stage_studies(documents, keep=VERSION[1:]).drop("std_ages", "keywords").withColumns(
        {"interventions": fields("interventions", "type", "name"), "locations": fields("locations", "country")})


def report_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(report, labels, n): the counts that the three reports are made of."""
    groups = {
        "trials_by_type_and_phase": tables[FACT].where("study_type IS NOT NULL").select(F.array("study_type", "phases").alias("labels")),
        "top_conditions": tables["bridge_study_condition"].select(F.array("condition_name").alias("labels")),
        "trials_by_country": tables["bridge_study_country"].select(F.array("country").alias("labels")),
    }
    return reduce(DataFrame.unionByName, [rows.groupBy("labels").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("report"), "labels", "n")
                                          for name, rows in groups.items()])


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("report", "labels").agg(F.sum("n").alias("n")).where("n <> 0")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Bring the tables of ``root`` up to date with newly landed documents; documents without a study id are left out."""
    folders = _complete_folders(spark, root)
    if folders and folders[-1].removesuffix(MERGED) >= _name(batch_id):
        return
    target = f"{root}/model/{_name(batch_id)}"
    documents = batch.where(path(NCT_ID).isNotNull())
    touched = {f"bucket={row.bucket}" for row in documents.select(_bucket(path(NCT_ID), buckets)).distinct().collect()}

    before = {name: _read(spark, root, name, folders, touched) for name in MODELS}
    known = before[FACT].select("nct_id", F.struct(*VERSION).alias("known"))
    newest = documents.groupBy(path(NCT_ID).alias("nct_id")).agg(F.max(version_order(documents)).alias("version"))
    newer = newest.join(known, "nct_id", "left").where("known IS NULL OR version > known").select("version.record_id")
    _staged(documents).join(newer, "record_id").write.mode("overwrite").parquet(f"{target}/changed")
    changed = spark.read.parquet(f"{target}/changed")
    ids = changed.select("nct_id")

    after = {name: model(changed) for name, model in MODELS.items()}
    if not changed.isEmpty():
        for name, rows in after.items():
            _write(rows, f"{target}/{name}", buckets)
    gone = report_counts({name: rows.join(ids, "nct_id", "left_semi") for name, rows in before.items()})
    changes = report_counts(after).unionByName(gone.withColumn("n", -F.col("n")))
    _total(changes).write.mode("overwrite").parquet(f"{target}/{CHANGES}")


def merge_batches(spark: SparkSession, root: str, buckets: int = BUCKETS) -> list[str]:
    """Write the tables as they are now into one folder; returns the folders that it replaces.

    Batches may land meanwhile. A merge that was interrupted has no effect and is done anew.
    """
    folders = _complete_folders(spark, root)
    if len(folders) < 2:
        return []
    target = f"{root}/model/{folders[-1].removesuffix(MERGED)}{MERGED}"
    for name in MODELS:
        _write(_read(spark, root, name, folders), f"{target}/{name}", buckets)
    _total(_changes(spark, root, folders)).write.mode("overwrite").parquet(f"{target}/{CHANGES}")
    return [f"{root}/model/{folder}" for folder in folders]


def _changes(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    paths = [f"{root}/model/{folder}/{CHANGES}" for folder in folders]
    schema = "report string, labels array<string>, n bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def refresh_current_studies(spark: SparkSession, stream: DataFrame, root: str, merge_every: int = MERGE_EVERY, buckets: int = BUCKETS) -> DataFrame:
    """Work off the documents that have landed; returns one row per study, from its current version.

    Every ``merge_every`` batches the folders are merged. Those that a merge replaced are removed with the next one, or at the end,
    if this run made them; frames that were opened on them must be opened again by then.
    """
    made, replaced = set(), []

    def clear() -> None:
        for folder in replaced:
            if folder in made:
                remove_dir(spark, folder)
        replaced.clear()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(path(NCT_ID).isNull()).write.mode("overwrite").parquet(f"{root}/set_aside/batch_id={batch_id}")
        apply_batch(spark, batch, batch_id, root, buckets)
        made.add(f"{root}/model/{_name(batch_id)}")
        if (batch_id + 1) % merge_every == 0:
            clear()
            replaced.extend(merge_batches(spark, root, buckets))
            made.add(f"{root}/model/{_name(batch_id)}{MERGED}")

    run_until_caught_up(stream, handle, f"{root}/_checkpoint")
    clear()
    return current_studies(spark, root)


def current_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The fact table or a bridge (a key of ``MODELS``) as of the last complete batch."""
    return _read(spark, root, name, _complete_folders(spark, root))


def current_studies(spark: SparkSession, root: str) -> DataFrame:
    return current_model(spark, root, FACT).select("nct_id", "record_id", "last_update_post_date", "overall_status", "enrollment_count", "has_results")


def current_reports(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The three reports as of the last complete batch, from their counts alone: report, labels, trial_count, rnk, pct_of_total."""
    counts = _total(_changes(spark, root, _complete_folders(spark, root))).withColumnRenamed("n", "trial_count")
    part = lambda name: counts.where(F.col("report") == name)
    by_type = part("trials_by_type_and_phase").withColumns({"rnk": F.lit(None).cast("long"), "pct_of_total": F.lit(None).cast("double")})
    conditions = rank_desc(part("top_conditions"), "trial_count", top=top).withColumn("pct_of_total", F.lit(None).cast("double"))
    countries = rank_desc(part("trials_by_country"), "trial_count", total_col="_total")
    countries = countries.withColumn("pct_of_total", percent_half_up(F.col("trial_count"), F.col("_total")))
    columns = ["report", "labels", "trial_count", "rnk", "pct_of_total"]
    return reduce(DataFrame.unionByName, [report.select(*columns) for report in (by_type, conditions, countries)])


# Entry points over a source folder ------------------------------------------------

def run_incremental_refresh_studies(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_current_studies(spark, landed_stream(spark, folder), new_run_dir(spark, "current-studies"))
