"""One table of current studies from all feeds: landed records, pages of the listing, and landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.dates import safe_date
from trialmart.operators.nested import path
from trialmart.plans.curation import NCT_ID
from trialmart.plans.staging import FULL_DATE_FIELDS
from trialmart.session import new_run_dir
from trialmart.sources.ndjson import classify_lines
from trialmart.sources.pages import unpack_pages
from trialmart.sources.tables import API_PAGES, LANDED_LINES, read_table, read_trial_records

# Feeds with the column that counts their documents.
FEEDS = {"records": "n_records", "pages": "n_page_studies", "lines": "n_lines"}


def _fitting(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose JSON text in ``column`` fits the declared layout, parsed into ``document``.

    Texts are parsed once, when the result is stored. A filter on an unstored one would parse a text anew for
    each field that it compares.
    """
    location = new_run_dir(rows.sparkSession, "parsed-feed")
    parsed = classify_lines(rows, column).drop(column)
    parsed.write.parquet(location)
    return rows.sparkSession.read.schema(parsed.schema).parquet(location).where("status = 'valid'")


def feed_documents(raw: DataFrame, pages: DataFrame, lines: DataFrame) -> DataFrame:
    """(feed, document, record_id, landed_at, protocolSection, hasResults): every document with a study id.

    ``document`` names it within its feed. Studies and lines that don't fit the declared layout are left out, and a
    file that was loaded twice gives its lines once.
    """
    studies = _fitting(unpack_pages(pages)[0].join(pages.select("page_id", "fetched_at"), "page_id"), "study_json")
    landed = _fitting(lines.dropDuplicates(["file_name", "line_no"]), "line")
    unknown = F.lit(None)
    columns = ["record_id", "landed_at", "protocolSection", "hasResults"]
    parts = [
        raw.select(F.lit("records").alias("feed"), F.struct(F.lit("").alias("file"), F.col("record_id").alias("row"), F.lit(0).alias("position")).alias("document"), *columns),
        studies.select(F.lit("pages").alias("feed"), F.struct(F.lit("").alias("file"), F.col("page_id").alias("row"), F.col("position")).alias("document"),
                       unknown.cast("long").alias("record_id"), F.col("fetched_at").alias("landed_at"), "document.*"),
        landed.select(F.lit("lines").alias("feed"), F.struct(F.col("file_name").alias("file"), F.col("line_no").alias("row"), F.lit(0).alias("position")).alias("document"),
                      unknown.cast("long").alias("record_id"), unknown.cast("timestamp").alias("landed_at"), "document.*"),
    ]
    return reduce(DataFrame.unionByName, parts).where(path(NCT_ID).isNotNull())


def merge_feeds(documents: DataFrame, location: str) -> DataFrame:
    """Write each study's current document below ``location``, in the layout of landed records; returns a row for each study.

    The current document is one with the latest update among all feeds. Studies are compared by a few small
    columns; whole documents are only moved when the current ones are picked.
    """
    updated = safe_date(path(FULL_DATE_FIELDS["last_update_post_date"]))
    version = F.struct(updated.alias("last_update_post_date"), F.col("landed_at"), F.col("feed"), F.col("document"),
                       path("protocolSection.statusModule.overallStatus").alias("overall_status"))
    studies = (documents.select(path(NCT_ID).alias("nct_id"), "feed", version.alias("version")).groupBy("nct_id")
               .agg(*[F.count_if(F.col("feed") == feed).alias(name) for feed, name in FEEDS.items()], F.max("version").alias("newest")))
    studies.write.parquet(f"{location}/studies")
    studies = documents.sparkSession.read.parquet(f"{location}/studies")
    current = studies.select("newest.feed", "newest.document")
    documents.join(current, ["feed", "document"], "left_semi").drop("feed", "document").write.parquet(f"{location}/documents")
    return studies.select("nct_id", *FEEDS.values(), "newest.last_update_post_date", "newest.overall_status")


def merge_study_feeds(spark: SparkSession, folder: str) -> DataFrame:
    documents = feed_documents(read_trial_records(spark, folder), read_table(spark, folder, API_PAGES), read_table(spark, folder, LANDED_LINES))
    return merge_feeds(documents, new_run_dir(spark, "merged-feeds"))
