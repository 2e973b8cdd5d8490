"""Scans of the registry's source tables.

Every table is one Parquet dataset named ``<name>.parquet`` below a source folder; the
folder is always an argument. Scans are lazy so that Catalyst can push filters and
prune nested columns down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIAL_RECORDS = "trial_records"
API_PAGES = "api_pages"
LANDED_LINES = "landed_lines"
ERASURE_REQUESTS = "erasure_requests"
COUNTRY_CODES = "country_codes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_trial_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed study documents: record_id, landed_at, protocolSection, hasResults."""
    return read_table(spark, folder, TRIAL_RECORDS)
