"""The studies as normalised tables, in which every text is stored once.

Members (organisations, conditions, sites, ...) have a key made from their values, and all other tables refer to
them by it. A site refers to its city and a city to its country. Only current versions of studies count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.dimensional import surrogate_key
from trialmart.plans import reports
from trialmart.plans.curation import current_documents
from trialmart.plans.staging import ARRAY_COLUMNS, STAGING_COLUMN_NAMES, stage_studies
from trialmart.session import new_run_dir
from trialmart.sources.sinks import publish, relation_sizes
from trialmart.sources.tables import read_trial_records

LAYER = "snowflake"
MEMBERS = {
    "organization": ["name", "class"],
    "condition": ["condition"],
    "keyword": ["keyword"],
    "intervention": ["type", "name"],
    "country": ["country"],
    "city": ["city", "country"],
    "site": ["facility", "city", "country"],
    "contact": ["name", "role", "phone", "email"],
}
# Columns by which a member refers to another one, instead of that one's text.
REFERENCES = {"city": {"country": ["country"]}, "site": {"city": ["city", "country"]}}
_ORGANIZATIONS = {"organization_key": ("org_full_name", "org_class"), "lead_sponsor_key": ("lead_sponsor_name", "lead_sponsor_class")}


def member_key(relation: str, values: Sequence[Column]) -> Column:
    """The key of a member; null if none of its values is known."""
    return F.when(F.coalesce(*values).isNotNull(), surrogate_key(relation, values))


def _members(relation: str, rows: DataFrame) -> DataFrame:
    """Distinct members of the columns of ``rows`` with their keys, and with those of other members in place of their text."""
    names, refer = MEMBERS[relation], REFERENCES.get(relation, {})
    replaced = {name for columns in refer.values() for name in columns}
    keys = [member_key(other, [F.col(name) for name in columns]).alias(f"{other}_key") for other, columns in refer.items()]
    return (rows.select(*names).distinct().select(member_key(relation, [F.col(name) for name in names]).alias(f"{relation}_key"), *keys, *[n for n in names if n not in replaced])
            .where(F.col(f"{relation}_key").isNotNull()))


def normalised(stg: DataFrame) -> dict[str, DataFrame]:
    """Every relation by name, from staged rows with one row per study."""
    organizations = [stg.select(F.col(name).alias("name"), F.col(kind).alias("class")) for name, kind in _ORGANIZATIONS.values()]
    # Only the fields in use, taken before the sites are exploded, so that the scan leaves the others out.
    fields = ["facility", "city", "country", "contacts"]
    sites = stg.select("nct_id", F.explode(F.arrays_zip(*[F.col(f"locations.{name}").alias(name) for name in fields])).alias("s")).select("nct_id", *[F.col("s").getField(n).alias(n) for n in fields])
    rows = {
        "organization": organizations[0].unionAll(organizations[1]),
        "condition": stg.select("nct_id", F.explode("conditions").alias("condition")),
        "keyword": stg.select("nct_id", F.explode("keywords").alias("keyword")),
        "intervention": stg.select("nct_id", F.explode("interventions").alias("i")).select("nct_id", "i.type", "i.name"),
        "country": sites, "city": sites, "site": sites,
    }
    site = member_key("site", [F.col(name) for name in MEMBERS["site"]]).alias("site_key")
    listed = sites.select("nct_id", site, F.explode("contacts").alias("c")).select("nct_id", "site_key", *[F.col(f"c.{name}").alias(name) for name in MEMBERS["contact"]])
    rows["contact"] = listed

    own = [name for name in STAGING_COLUMN_NAMES if name not in ARRAY_COLUMNS and name not in sum(_ORGANIZATIONS.values(), ())]
    keys = [member_key("organization", [F.col(name) for name in columns]).alias(key) for key, columns in _ORGANIZATIONS.items()]
    tables = {"study": stg.select(*own, *keys), **{relation: _members(relation, found) for relation, found in rows.items()}}
    for relation in ("condition", "keyword", "intervention", "site"):
        key = member_key(relation, [F.col(name) for name in MEMBERS[relation]]).alias(f"{relation}_key")
        tables[f"study_{relation}"] = rows[relation].select("nct_id", key).where(F.col(f"{relation}_key").isNotNull()).distinct()
    contact = member_key("contact", [F.col(name) for name in MEMBERS["contact"]]).alias("contact_key")
    tables["study_site_contact"] = listed.select("nct_id", "site_key", contact).where("site_key IS NOT NULL AND contact_key IS NOT NULL").distinct()
    return tables


def reports_from(table) -> dict[str, DataFrame]:
    """The three reports from published relations, which ``table`` gives by name. Each study lists a condition once here."""
    conditions = table("study_condition").join(table("condition"), "condition_key").select("nct_id", F.col("condition").alias("condition_name"))
    countries = (table("study_site").join(table("site"), "site_key").join(table("city"), "city_key").join(table("country"), "country_key")
                 .select("nct_id", "country").distinct())
    return {"trials_by_type_and_phase": reports.trials_by_type_and_phase(table("study")), "top_conditions": reports.top_conditions(conditions),
            "trials_by_country": reports.trials_by_country(countries)}


def publish_snowflake(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Publish every relation and the reports built from them; returns (relation, row_count) of the relations.

    Staging is published first, so that documents are parsed once for all relations.
    """
    publish(stage_studies(current_documents(raw)), LAYER, "staged", root)
    tables = normalised(spark.table(f"{LAYER}.staged"))
    for name, table in tables.items():
        publish(table, LAYER, name, root)
    for name, report in reports_from(lambda name: spark.table(f"{LAYER}.{name}")).items():
        publish(report, f"{LAYER}_marts", name, root)
    return relation_sizes(spark, [(LAYER, name) for name in tables]).select("relation", "row_count")


def publish_snowflake_schema(spark: SparkSession, folder: str) -> DataFrame:
    return publish_snowflake(spark, read_trial_records(spark, folder), new_run_dir(spark, "snowflake"))
