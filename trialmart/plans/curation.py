"""Curation jobs: current versions, lookups, surrogate keys and contact erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.dates import safe_date, strip_space
from trialmart.operators.dimensional import natural_key, surrogate_key
from trialmart.operators.graph import connected_components
from trialmart.operators.nested import path, unnest, unnest_structs
from trialmart.plans import star
from trialmart.plans.analytics import site_elements
from trialmart.plans.staging import FULL_DATE_FIELDS, stage_studies, staged_trial_records
from trialmart.session import cut_lineage, new_run_dir
from trialmart.sources.sinks import publish, publish_and_read
from trialmart.sources.tables import COUNTRY_CODES, ERASURE_REQUESTS, read_table, read_trial_records

NCT_ID = "protocolSection.identificationModule.nctId"


# Current version of each study -----------------------------------------------------

def version_order(raw: DataFrame):
    """Ordering key of a document's version: last update posted (NULL oldest), then
    landing time, then record id. Struct comparison puts NULL fields first."""
    return F.struct(safe_date(path(FULL_DATE_FIELDS["last_update_post_date"])).alias("last_update_post_date"),
                    F.col("landed_at"), F.col("record_id"))


def latest_versions(raw: DataFrame) -> DataFrame:
    """nct_id, record_id, landed_at and n_documents of each study's newest document.

    A max over a small struct per study is a hash aggregate with map-side combining; no
    document is sorted or shuffled whole.
    """
    keyed = raw.select(path(NCT_ID).alias("nct_id"), version_order(raw).alias("_v")).where(F.col("nct_id").isNotNull())
    best = keyed.groupBy("nct_id").agg(F.max("_v").alias("_v"), F.count(F.lit(1)).alias("n_documents"))
    return best.select("nct_id", F.col("_v.record_id").alias("record_id"), F.col("_v.landed_at").alias("landed_at"),
                       "n_documents")


def current_documents(raw: DataFrame) -> DataFrame:
    """The full newest document of every study, with its document count."""
    winners = latest_versions(raw).select("record_id", "n_documents")
    return raw.join(winners, "record_id", "inner")


# Country lookup ---------------------------------------------------------------------

def country_lookup(codes: DataFrame) -> DataFrame:
    """One code per exact country name (the smallest if a name were listed twice)."""
    return codes.groupBy("country_name").agg(F.min("country_code").alias("country_code"))


def enrich_countries(dim_country: DataFrame, codes: DataFrame) -> DataFrame:
    lookup = country_lookup(codes)
    joined = dim_country.join(lookup, dim_country["country"] == lookup["country_name"], "left")
    return joined.select("country", "country_code")


def unmatched_site_countries(raw: DataFrame, codes: DataFrame) -> DataFrame:
    sites = site_elements(raw).where(F.col("country").isNotNull())
    names = country_lookup(codes).select("country_name")
    unmatched = sites.join(names, sites["country"] == names["country_name"], "left_anti")
    return unmatched.groupBy("country").agg(F.count(F.lit(1)).alias("sites"),
                                            F.countDistinct("nct_id").alias("studies"))


# Surrogate keys ---------------------------------------------------------------------

DIMENSION_KEYS = {
    "study_type": ["study_type"],
    "condition": ["condition_name"],
    "intervention": ["intervention_type", "intervention_name"],
    "country": ["country"],
}


def dimensions(stg: DataFrame) -> dict[str, DataFrame]:
    return {
        "study_type": star.dim_study_type(stg),
        "condition": star.dim_condition(stg),
        "intervention": star.dim_intervention(stg),
        "country": star.dim_country(stg),
    }


def with_surrogate_key(df: DataFrame, dimension: str, key_col: str | None = None) -> DataFrame:
    keys = DIMENSION_KEYS[dimension]
    return df.withColumn(key_col or f"{dimension}_key", surrogate_key(dimension, keys))


def keyed_star(stg: DataFrame) -> dict[str, DataFrame]:
    """Dimensions and bridges carrying the surrogate key of the members they hold."""
    dims = {f"dim_{name}": with_surrogate_key(dim, name) for name, dim in dimensions(stg).items()}
    bridges = {
        "bridge_study_condition": with_surrogate_key(star.bridge_study_condition(stg), "condition"),
        "bridge_study_intervention": with_surrogate_key(star.bridge_study_intervention(stg), "intervention"),
        "bridge_study_country": with_surrogate_key(star.bridge_study_country(stg), "country"),
    }
    return {**dims, **bridges}


def publish_keyed_star(stg: DataFrame) -> DataFrame:
    """Publish the dimensions and bridges with their keys, in place of those without.

    Returns (dimension, natural_key, surrogate_key) of every member, read from what was published.
    """
    published = {name: publish_and_read(df, "intermediate", name) for name, df in keyed_star(stg).items()}
    parts = [published[f"dim_{name}"].select(F.lit(name).alias("dimension"), natural_key(keys).alias("natural_key"), F.col(f"{name}_key").alias("surrogate_key"))
             for name, keys in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


# Contact erasure ----------------------------------------------------------------------

def contact_elements(raw: DataFrame) -> DataFrame:
    """One row per contact of every site: positions, facility, role and match keys."""
    docs = raw.select("record_id", path(NCT_ID).alias("nct_id"), path("protocolSection.contactsLocationsModule.locations").alias("locations"))
    sites = unnest_structs(docs, "locations", {"facility": "facility", "contacts": "contacts"}, keep=["record_id", "nct_id"], position="site_pos")
    contacts = unnest(sites, "contacts", "contact", keep=["record_id", "nct_id", "site_pos", "facility"], position="contact_pos")
    return contacts.select(
        "record_id", "nct_id", "site_pos", "contact_pos", "facility", F.col("contact.role").alias("role"),
        F.lower(strip_space(F.col("contact.email"))).alias("email_key"),
        F.nullif(F.regexp_replace(F.col("contact.phone"), "[^0-9]", ""), F.lit("")).alias("phone_key"),
        F.lower(strip_space(F.col("contact.name"))).alias("name_key"))


def request_keys(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        F.lower(strip_space(F.col("email"))).alias("req_email"),
        F.nullif(F.regexp_replace(F.col("phone"), "[^0-9]", ""), F.lit("")).alias("req_phone"),
        F.lower(strip_space(F.col("person_name"))).alias("req_name"))


def _match_keys(email, phone, name) -> F.Column:
    """Keys under which a contact or request can match: its e-mail, and its phone digits
    together with its name. A NULL part gives no key of that kind."""
    by_email = F.when(email.isNotNull(), F.concat(F.lit("e\u0001"), email))
    by_phone = F.when(phone.isNotNull() & name.isNotNull(), F.concat(F.lit("p\u0001"), phone, F.lit("\u0001"), name))
    return F.array_compact(F.array(by_email, by_phone))


def matching_contacts(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """(request, contact) pairs where the e-mail matches, or the phone digits and the name do.

    Both sides are expanded to their match keys, so the two rules become one equi-join
    over a single scan of the contacts. Adaptive execution broadcasts the requests while
    they are small, and otherwise splits the join at a person listed at very many sites.

    Repeats are dropped before the join, among the contacts that are asked for: the pairs can be many times as many.
    A pair that matches in both ways comes from its e-mail only.
    """
    asked = (request_keys(requests).select("request_id", "req_email", _match_keys(F.col("req_email"), F.col("req_phone"), F.col("req_name")).alias("_keys"))
             .groupBy("request_id").agg(F.collect_set("req_email").alias("_emails"), F.array_distinct(F.flatten(F.collect_list("_keys"))).alias("_keys"))
             .select("request_id", "_emails", F.explode("_keys").alias("_key")))
    columns = ["record_id", "nct_id", "site_pos", "contact_pos", "facility", "role"]
    contacts = contact_elements(raw).select(
        *columns, "email_key", F.explode(_match_keys(F.col("email_key"), F.col("phone_key"), F.col("name_key"))).alias("_key"))
    contacts = contacts.join(asked.select("_key").distinct(), "_key", "left_semi").distinct()
    once = F.col("_key").startswith("e") | ~F.coalesce(F.array_contains("_emails", F.col("email_key")), F.lit(False))
    return contacts.join(asked, "_key").where(once).select("request_id", *columns)


def erase_contacts(raw: DataFrame, matches: DataFrame) -> DataFrame:
    """Rewrite documents without the matched contact elements; everything else stays."""
    removed = (matches.select("record_id", F.struct(F.col("site_pos").cast("int").alias("s"),
                                                   F.col("contact_pos").cast("int").alias("c")).alias("pos"))
               .distinct().groupBy("record_id").agg(F.collect_set("pos").alias("_removed")))
    # The positions are held in memory and the documents pass by: whole documents are never sorted.
    joined = raw.join(removed.hint("shuffle_hash"), "record_id", "left")
    locations = path("protocolSection.contactsLocationsModule.locations")
    kept = F.transform(locations, lambda site, i: site.withField(
        "contacts", F.filter(site.getField("contacts"), lambda c, j: ~F.array_contains(
            F.col("_removed"), F.struct(i.cast("int").alias("s"), j.cast("int").alias("c"))))))
    rewritten = F.col("protocolSection").withField("contactsLocationsModule.locations", kept)
    section = F.when(F.col("_removed").isNotNull(), rewritten).otherwise(F.col("protocolSection"))
    return joined.select(*[section.alias(c) if c == "protocolSection" else F.col(c) for c in raw.columns])


def erasure_log(requests: DataFrame, matches: DataFrame) -> DataFrame:
    counts = matches.groupBy("request_id").agg(F.count(F.lit(1)).alias("contacts_removed"),
                                               F.countDistinct("record_id").alias("records_changed"))
    return (requests.select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce("contacts_removed", F.lit(0)).cast("long").alias("contacts_removed"),
                    F.coalesce("records_changed", F.lit(0)).cast("long").alias("records_changed")))


def erase_person_contacts_job(spark: SparkSession, raw: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Replace the published documents, and the models that carry locations, by ones without the contacts.

    Returns the log, kept under ``root`` with the new tables. Folders of earlier publications stay
    as they are, since frames may still read them; delete them to remove the contacts from storage.
    """
    matches = matching_contacts(raw, requests).cache()
    erasure_log(requests, matches).write.parquet(f"{root}/erasure_log")
    publish(erase_contacts(raw, matches), "raw", "raw_studies", root)
    publish(stage_studies(spark.table("raw.raw_studies")), "staging", "stg_study", root)
    stg = spark.table("staging.stg_study")
    publish(star.dim_country(stg), "intermediate", "dim_country", root)
    publish(star.bridge_study_country(stg), "intermediate", "bridge_study_country", root)
    matches.unpersist()
    return spark.read.parquet(f"{root}/erasure_log")


# Contact register ---------------------------------------------------------------------

def contact_register(raw: DataFrame) -> DataFrame:
    """One row per person named as a site contact, with all names, e-mails and phones.

    Contacts are the same person if their e-mails are equal, or their phones and names are (both
    names may be missing), or if a chain of such contacts links them. Contacts with neither e-mail
    nor phone are left out. A contact with both is an edge between its e-mail and its phone.
    """
    given = lambda key: F.nullif(F.col(key), F.lit("")).alias(key)
    contacts = contact_elements(raw).select("record_id", "nct_id", given("name_key"), given("email_key"), given("phone_key"))
    by_email = F.concat(F.lit("e:"), "email_key")
    by_phone = F.concat(F.lit("p:"), "phone_key", F.coalesce(F.concat(F.lit(":"), "name_key"), F.lit("")))
    counted = cut_lineage(contacts.withColumn("key", F.coalesce(by_email, by_phone)).withColumn("other", F.coalesce(by_phone, by_email))
                          .where("key IS NOT NULL").groupBy("key", "other", "name_key", "email_key", "phone_key", "record_id", "nct_id")
                          .agg(F.count(F.lit(1)).alias("n")))
    persons = connected_components(counted.select("key", "other").distinct(), "key", "other").withColumnRenamed("node", "key")
    known = cut_lineage(counted.join(persons, "key").drop("key", "other"))
    listed = lambda key, alias: F.array_sort(F.collect_set(key)).alias(alias)
    details = (known.select("component", "name_key", "email_key", "phone_key").distinct().groupBy("component")
               .agg(listed("name_key", "names"), listed("email_key", "emails"), listed("phone_key", "phones")))
    sizes = known.groupBy("component").agg(F.sum("n").alias("n_contacts"), F.countDistinct("record_id").alias("n_records"),
                                           F.countDistinct("nct_id").alias("n_studies"))
    return details.join(sizes, "component").drop("component")


# Entry points over a source folder ------------------------------------------------

def build_contact_register(spark: SparkSession, folder: str) -> DataFrame:
    return contact_register(read_trial_records(spark, folder))


def run_dedupe_latest_study_version(spark: SparkSession, folder: str) -> DataFrame:
    location = f"{new_run_dir(spark, 'current-studies')}/documents"
    current_documents(read_trial_records(spark, folder)).write.mode("overwrite").parquet(location)
    stored = spark.read.parquet(location)
    return stored.select(path(NCT_ID).alias("nct_id"), "record_id", "landed_at", "n_documents")


def run_enrich_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enrich_countries(star.dim_country(staged_trial_records(spark, folder)),
                                read_table(spark, folder, COUNTRY_CODES))
    return publish_and_read(enriched, "intermediate", "dim_country_enriched")


def run_unmatched_site_countries(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_site_countries(read_trial_records(spark, folder), read_table(spark, folder, COUNTRY_CODES))


def run_surrogate_keys_for_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return publish_keyed_star(staged_trial_records(spark, folder))


def run_find_person_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return matching_contacts(read_trial_records(spark, folder), read_table(spark, folder, ERASURE_REQUESTS))


def run_erase_person_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return erase_person_contacts_job(spark, read_trial_records(spark, folder),
                                     read_table(spark, folder, ERASURE_REQUESTS), new_run_dir(spark, "erasure"))
