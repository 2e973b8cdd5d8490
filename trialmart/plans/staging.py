"""Staging: one typed, flat row per landed study document (51 columns).

No rows are filtered or deduplicated here; repeated documents and documents without a
study id stay, and the checks downstream report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.dates import parse_partial_date, safe_date
from trialmart.functions.labels import join_labels
from trialmart.operators.nested import path
from trialmart.sources.tables import read_trial_records

P = "protocolSection."
IDENT = P + "identificationModule."
STATUS = P + "statusModule."
DESIGN = P + "designModule."
ELIG = P + "eligibilityModule."

# Columns whose text is parsed by the partial-date rule, with their source paths.
PARTIAL_DATE_FIELDS = {
    "start_date": STATUS + "startDateStruct.date",
    "primary_completion_date": STATUS + "primaryCompletionDateStruct.date",
    "completion_date": STATUS + "completionDateStruct.date",
}

# Columns whose text must be a full date, with their source paths.
FULL_DATE_FIELDS = {
    "study_first_submit_date": STATUS + "studyFirstSubmitDate",
    "study_first_submit_qc_date": STATUS + "studyFirstSubmitQcDate",
    "study_first_post_date": STATUS + "studyFirstPostDateStruct.date",
    "last_update_submit_date": STATUS + "lastUpdateSubmitDate",
    "last_update_post_date": STATUS + "lastUpdatePostDateStruct.date",
    "results_first_post_date": STATUS + "resultsFirstPostDateStruct.date",
}

# All nine parsed date columns with their source text.
DATE_FIELDS = {**PARTIAL_DATE_FIELDS, **FULL_DATE_FIELDS}

# The five array columns that the fact table leaves out.
ARRAY_COLUMNS = ["std_ages", "conditions", "keywords", "interventions", "locations"]


def staging_columns():
    """(name, Column) pairs of the staged study row, in output order."""
    field = path
    return [
        ("nct_id", field(IDENT + "nctId")),
        ("brief_title", field(IDENT + "briefTitle")),
        ("official_title", field(IDENT + "officialTitle")),
        ("acronym", field(IDENT + "acronym")),
        ("org_study_id", field(IDENT + "orgStudyIdInfo.id")),
        ("org_full_name", field(IDENT + "organization.fullName")),
        ("org_class", field(IDENT + "organization.class")),
        ("lead_sponsor_name", field(P + "sponsorCollaboratorsModule.leadSponsor.name")),
        ("lead_sponsor_class", field(P + "sponsorCollaboratorsModule.leadSponsor.class")),
        ("overall_status", field(STATUS + "overallStatus")),
        ("last_known_status", field(STATUS + "lastKnownStatus")),
        ("why_stopped", field(STATUS + "whyStopped")),
        ("status_verified_date", field(STATUS + "statusVerifiedDate")),
        ("has_expanded_access", field(STATUS + "expandedAccessInfo.hasExpandedAccess")),
        ("start_date", parse_partial_date(path(PARTIAL_DATE_FIELDS["start_date"]))),
        ("start_date_type", field(STATUS + "startDateStruct.type")),
        ("primary_completion_date", parse_partial_date(path(PARTIAL_DATE_FIELDS["primary_completion_date"]))),
        ("primary_completion_date_type", field(STATUS + "primaryCompletionDateStruct.type")),
        ("completion_date", parse_partial_date(path(PARTIAL_DATE_FIELDS["completion_date"]))),
        ("completion_date_type", field(STATUS + "completionDateStruct.type")),
        *[(name, safe_date(path(source))) for name, source in FULL_DATE_FIELDS.items()],
        ("has_dmc", field(P + "oversightModule.oversightHasDmc")),
        ("is_fda_regulated_drug", field(P + "oversightModule.isFdaRegulatedDrug")),
        ("is_fda_regulated_device", field(P + "oversightModule.isFdaRegulatedDevice")),
        ("study_type", field(DESIGN + "studyType")),
        ("phases", join_labels(path(DESIGN + "phases"), "/")),
        ("enrollment_count", path(DESIGN + "enrollmentInfo.count").cast("long")),
        ("enrollment_type", field(DESIGN + "enrollmentInfo.type")),
        ("design_allocation", field(DESIGN + "designInfo.allocation")),
        ("intervention_model", field(DESIGN + "designInfo.interventionModel")),
        ("primary_purpose", field(DESIGN + "designInfo.primaryPurpose")),
        ("observational_model", field(DESIGN + "designInfo.observationalModel")),
        ("masking", field(DESIGN + "designInfo.maskingInfo.masking")),
        ("target_duration", field(DESIGN + "targetDuration")),
        ("eligibility_sex", field(ELIG + "sex")),
        ("gender_based", field(ELIG + "genderBased")),
        ("minimum_age", field(ELIG + "minimumAge")),
        ("maximum_age", field(ELIG + "maximumAge")),
        ("healthy_volunteers", field(ELIG + "healthyVolunteers")),
        ("std_ages", field(ELIG + "stdAges")),
        ("conditions", field(P + "conditionsModule.conditions")),
        ("keywords", field(P + "conditionsModule.keywords")),
        ("interventions", field(P + "armsInterventionsModule.interventions")),
        ("locations", field(P + "contactsLocationsModule.locations")),
        ("ipd_sharing", field(P + "ipdSharingStatementModule.ipdSharing")),
        ("has_results", F.col("hasResults")),
    ]


# Output column names of staging, in order.
STAGING_COLUMN_NAMES = [
    "nct_id", "brief_title", "official_title", "acronym", "org_study_id", "org_full_name", "org_class",
    "lead_sponsor_name", "lead_sponsor_class", "overall_status", "last_known_status", "why_stopped",
    "status_verified_date", "has_expanded_access", "start_date", "start_date_type",
    "primary_completion_date", "primary_completion_date_type", "completion_date", "completion_date_type",
    "study_first_submit_date", "study_first_submit_qc_date", "study_first_post_date",
    "last_update_submit_date", "last_update_post_date", "results_first_post_date", "has_dmc",
    "is_fda_regulated_drug", "is_fda_regulated_device", "study_type", "phases", "enrollment_count",
    "enrollment_type", "design_allocation", "intervention_model", "primary_purpose", "observational_model",
    "masking", "target_duration", "eligibility_sex", "gender_based", "minimum_age", "maximum_age",
    "healthy_volunteers", "std_ages", "conditions", "keywords", "interventions", "locations", "ipd_sharing",
    "has_results",
]


def stage_studies(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten and type raw study documents; ``keep`` carries raw columns along first."""
    return raw.select(*keep, *[column.alias(name) for name, column in staging_columns()])


def staged_trial_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staging over the ``trial_records`` table of ``folder``."""
    return stage_studies(read_trial_records(spark, folder))
