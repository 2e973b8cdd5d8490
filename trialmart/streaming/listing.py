"""Landing studies of the paged listing only when they are new or have changed.

The listing is fetched again and again, mostly with the same studies. Each batch compares the studies of its pages with
what was last fetched under the same id, and lands the differing ones as newline-delimited JSON. What was last
fetched is kept as a digest for each study, in a folder for each batch that a replay replaces.

Pages are expected in the order in which they were fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmart.session import new_run_dir
from trialmart.sources.ndjson import land_documents
from trialmart.sources.pages import parse_pages, study_rows
from trialmart.sources.storage import exists
from trialmart.sources.tables import API_PAGES
from trialmart.streaming.landed import run_until_caught_up

PAGES_SCHEMA = "page_id bigint, chain string, page_token string, fetched_at timestamp, http_status int, body string"
FETCH_ORDER = ("fetched_at", "page_id", "position")


def json_digest(text: Column) -> Column:
    """Equal for JSON texts of the same value: white space, escapes and the order of fields make no difference.

    A text with a repeated field name has no single value and is taken as it is.
    """
    return F.sha2(F.coalesce(F.to_json(F.try_parse_json(text)), text), 256)


def changed_studies(pages: DataFrame, fetched_before: DataFrame) -> DataFrame:
    """The studies of good pages with their ``digest`` and ``change``: 'new', 'changed', or null for what is known already.

    ``fetched_before`` has (nct_id, known), the digest of each study as last fetched. Studies without an id are always new.
    """
    studies = study_rows(parse_pages(pages).where("good"), ["page_id", "fetched_at"]).withColumn("digest", json_digest(F.col("study_json")))
    # Without an id there is nothing to compare with, so these rows stay where they are.
    unnamed = studies.where("nct_id IS NULL").withColumn("change", F.lit("new"))
    before = F.coalesce(F.lag("digest").over(Window.partitionBy("nct_id").orderBy(*FETCH_ORDER)), "known")
    named = (studies.where("nct_id IS NOT NULL").join(fetched_before, "nct_id", "left").withColumn("before", before)
             .withColumn("change", F.when(F.col("before").isNull(), "new").when(F.col("before") != F.col("digest"), "changed")))
    return named.select(unnamed.columns).unionAll(unnamed)


def _last_fetched(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """(nct_id, known) from the batches before ``batch_id``."""
    if not exists(spark, f"{root}/fetched"):
        return spark.createDataFrame([], "nct_id string, known string")
    earlier = spark.read.schema("nct_id string, digest string, batch_id bigint").parquet(f"{root}/fetched").where(F.col("batch_id") < batch_id)
    return earlier.groupBy("nct_id").agg(F.max_by("digest", "batch_id").alias("known"))


def land_changed_studies(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Work off the pages that have arrived; returns (page_id, position, nct_id, fetched_at, change) of all studies landed so far.

    The studies lie below ``<root>/studies``, one JSON document a line. After a stop, the next run goes on with the first
    page that wasn't committed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        changed_studies(batch, _last_fetched(spark, root, batch_id)).write.mode("overwrite").parquet(f"{root}/compared/{folder}")
        compared = spark.read.parquet(f"{root}/compared/{folder}")
        land_documents(compared.where("change IS NOT NULL"), "study_json", f"{root}/studies/{folder}")
        compared.where("change IS NOT NULL").drop("study_json", "digest").write.mode("overwrite").parquet(f"{root}/landed/{folder}")
        (compared.where("nct_id IS NOT NULL").groupBy("nct_id").agg(F.max_by("digest", F.struct(*FETCH_ORDER)).alias("digest"))
         .write.mode("overwrite").parquet(f"{root}/fetched/{folder}"))

    run_until_caught_up(stream, handle, f"{root}/_checkpoint")
    schema = "page_id bigint, position int, nct_id string, fetched_at timestamp, change string"
    return spark.read.schema(schema).parquet(f"{root}/landed").drop("batch_id") if exists(spark, f"{root}/landed") else spark.createDataFrame([], schema)


def page_stream(spark: SparkSession, folder: str, name: str = API_PAGES, files_per_batch: int = 200) -> DataFrame:
    """Stream ``<name>.parquet`` of ``folder``, a single file or a folder of part files, as files arrive."""
    return (spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}.parquet*"))


def stream_changed_studies(spark: SparkSession, folder: str) -> DataFrame:
    return land_changed_studies(spark, page_stream(spark, folder), new_run_dir(spark, "changed-studies"))
