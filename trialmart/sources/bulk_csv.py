"""Bulk CSV exports of the registry: many flat files, one study per row.

Layout (header row, UTF-8, RFC 4180 quoting):

``nct_number, study_title, acronym, study_status, why_stopped, conditions, keywords,
interventions, sponsor, funder_type, sex, min_age, max_age, phases, enrollment,
study_type, start_date, primary_completion_date, completion_date, first_posted,
results_first_posted, last_update_posted, locations, has_results``

List fields separate items with ``|``; an intervention is ``TYPE:name``; a location is
``facility;city;country``; ``has_results`` is ``YES`` or ``NO``. Files are read in
parallel (one task per file, as fields may hold line breaks) and each row becomes a study document of the
declared layout, with every field the export lacks set to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.conform import conform, element_type, struct_array
from trialmart.sources.schemas import study_document_schema

BULK_CSV_COLUMNS = [
    "nct_number", "study_title", "acronym", "study_status", "why_stopped", "conditions", "keywords",
    "interventions", "sponsor", "funder_type", "sex", "min_age", "max_age", "phases", "enrollment",
    "study_type", "start_date", "primary_completion_date", "completion_date", "first_posted",
    "results_first_posted", "last_update_posted", "locations", "has_results",
]
BULK_CSV_SCHEMA = ", ".join(f"{c} {'BIGINT' if c == 'enrollment' else 'STRING'}" for c in BULK_CSV_COLUMNS)
LIST_SEPARATOR = "|"


def read_bulk_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read every CSV file below ``location`` with the declared columns, failing on bad rows and on other headers."""
    return (spark.read.schema(BULK_CSV_SCHEMA)
            .options(header="true", enforceSchema="false", multiLine="true", escape='"', mode="FAILFAST")
            .csv(location).withColumn("source_file", F.input_file_name()))


def _items(column: str) -> F.Column:
    return F.when(F.col(column).isNotNull() & (F.col(column) != ""),
                  F.split(F.col(column), r"\|"))


def bulk_documents(rows: DataFrame) -> DataFrame:
    """Study documents (protocolSection, hasResults) from bulk CSV rows."""
    document = study_document_schema()
    section_type = document["protocolSection"].dataType
    p = "protocolSection."
    interventions = struct_array(_items("interventions"), element_type(document, p + "armsInterventionsModule.interventions"), {
        "type": lambda x: F.nullif(F.substring_index(x, ":", 1), F.lit("")),
        "name": lambda x: F.nullif(F.regexp_extract(x, r"^[^:]*:(.*)$", 1), F.lit("")),
    })
    locations = struct_array(_items("locations"), element_type(document, p + "contactsLocationsModule.locations"), {
        "facility": lambda x: F.nullif(F.split(x, ";").getItem(0), F.lit("")),
        "city": lambda x: F.nullif(F.split(x, ";").getItem(1), F.lit("")),
        "country": lambda x: F.nullif(F.split(x, ";").getItem(2), F.lit("")),
    })
    leaves = {
        "identificationModule.nctId": F.col("nct_number"),
        "identificationModule.briefTitle": F.col("study_title"),
        "identificationModule.acronym": F.col("acronym"),
        "statusModule.overallStatus": F.col("study_status"),
        "statusModule.whyStopped": F.col("why_stopped"),
        "statusModule.startDateStruct.date": F.col("start_date"),
        "statusModule.primaryCompletionDateStruct.date": F.col("primary_completion_date"),
        "statusModule.completionDateStruct.date": F.col("completion_date"),
        "statusModule.studyFirstPostDateStruct.date": F.col("first_posted"),
        "statusModule.resultsFirstPostDateStruct.date": F.col("results_first_posted"),
        "statusModule.lastUpdatePostDateStruct.date": F.col("last_update_posted"),
        "sponsorCollaboratorsModule.leadSponsor.name": F.col("sponsor"),
        "sponsorCollaboratorsModule.leadSponsor.class": F.col("funder_type"),
        "designModule.studyType": F.col("study_type"),
        "designModule.phases": _items("phases"),
        "designModule.enrollmentInfo.count": F.col("enrollment"),
        "eligibilityModule.sex": F.col("sex"),
        "eligibilityModule.minimumAge": F.col("min_age"),
        "eligibilityModule.maximumAge": F.col("max_age"),
        "conditionsModule.conditions": _items("conditions"),
        "conditionsModule.keywords": _items("keywords"),
        "armsInterventionsModule.interventions": interventions,
        "contactsLocationsModule.locations": locations,
    }
    return rows.select(
        "source_file",
        conform(leaves, section_type).alias("protocolSection"),
        F.when(F.col("has_results") == "YES", True).when(F.col("has_results") == "NO", False).alias("hasResults"))


def ingest_bulk_csv(spark: SparkSession, location: str, raw_location: str | None = None) -> DataFrame:
    """Read the bulk files in parallel and, when ``raw_location`` is given, append the
    documents to the raw study table there."""
    documents = bulk_documents(read_bulk_csv(spark, location))
    if raw_location:
        documents.write.mode("append").parquet(raw_location)
        return spark.read.parquet(raw_location)
    return documents
