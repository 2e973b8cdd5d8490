"""Structured Streaming jobs over landed study documents.

Every job reads the landed documents as a file stream and writes each micro-batch with
``foreachBatch`` into a folder named after the batch id, replacing it if the batch is
replayed. Together with the query checkpoint this makes a restart after a failure
neither lose nor repeat documents: a batch is either committed (its folder and its
checkpoint entry exist) or it is recomputed from the same files and overwritten.
Results are read back from the batch folders by ordinary batch queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.nested import path
from trialmart.plans.checks import ACCEPTED_STUDY_TYPES
from trialmart.sources.schemas import raw_record_schema
from trialmart.sources.tables import TRIAL_RECORDS

NCT_ID = "protocolSection.identificationModule.nctId"

# Files that one micro-batch takes, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200


def landed_stream(spark: SparkSession, folder: str, name: str = TRIAL_RECORDS,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream ``<name>.parquet`` of ``folder``, a single file or a folder of part files, as files land."""
    return (spark.readStream.schema(raw_record_schema()).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}.parquet*"))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


# Landed counts per day ----------------------------------------------------------------

def landed_counts_by_day(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Documents and distinct studies per UTC landing day.

    Each batch stores its (day, study) -> documents partial counts; distinct studies are
    counted when the partials are read, so no per-day set of ids is kept in state.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_date(F.col("landed_at")).alias("landing_date"), path(NCT_ID).alias("nct_id"))
         .groupBy("landing_date", "nct_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(_batch_dir(root, "day_study_counts", batch_id)))

    run_until_caught_up(stream, handle, f"{root}/_checkpoint")
    return read_landed_counts(spark, root)


def read_landed_counts(spark: SparkSession, root: str) -> DataFrame:
    partials = spark.read.parquet(f"{root}/day_study_counts")
    per_study = partials.groupBy("landing_date", "nct_id").agg(F.sum("n").alias("n"))
    return per_study.groupBy("landing_date").agg(F.sum("n").cast("long").alias("n_records"),
                                                 F.count("nct_id").alias("n_studies"))


# Record validation ---------------------------------------------------------------------

def validation_reasons() -> F.Column:
    """Failed row rules of a landed document, sorted by name (empty when valid)."""
    study_type = path("protocolSection.designModule.studyType")
    rules = [
        F.when(path(NCT_ID).isNull(), F.lit("null_nct_id")),
        F.when(path("protocolSection.statusModule.overallStatus").isNull(), F.lit("null_overall_status")),
        F.when(study_type.isNotNull() & ~study_type.isin(ACCEPTED_STUDY_TYPES), F.lit("unaccepted_study_type")),
    ]
    return F.array_sort(F.array_compact(F.array(*rules)))


def validate_records(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Append valid documents to the raw table and invalid ones, with reasons, to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the landed files: cached documents take many times the space of their compressed columns.
        checked = batch.withColumn("reasons", validation_reasons())
        (checked.where(F.size("reasons") == 0).drop("reasons")
         .write.mode("overwrite").parquet(_batch_dir(root, "raw_studies", batch_id)))
        (checked.where(F.size("reasons") > 0)
         .write.mode("overwrite").parquet(_batch_dir(root, "quarantine", batch_id)))

    run_until_caught_up(stream, handle, f"{root}/_checkpoint")
    return read_validation(spark, root)


def read_validation(spark: SparkSession, root: str) -> DataFrame:
    valid = spark.read.schema(raw_record_schema()).parquet(f"{root}/raw_studies").select(
        "record_id", path(NCT_ID).alias("nct_id"), F.lit(True).alias("valid"),
        F.array().cast("array<string>").alias("reasons"))
    quarantined = spark.read.parquet(f"{root}/quarantine").select(
        "record_id", path(NCT_ID).alias("nct_id"), F.lit(False).alias("valid"), "reasons")
    return valid.unionByName(quarantined)


# Entry points over a source folder ------------------------------------------------

def run_stream_landed_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    from trialmart.session import new_run_dir
    return landed_counts_by_day(spark, landed_stream(spark, folder), new_run_dir(spark, "landed-counts"))


def run_stream_validate_records(spark: SparkSession, folder: str) -> DataFrame:
    from trialmart.session import new_run_dir
    return validate_records(spark, landed_stream(spark, folder), new_run_dir(spark, "validated"))
