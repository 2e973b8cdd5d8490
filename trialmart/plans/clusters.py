"""Clusters of free-text condition names that denote the same condition.

Names are grouped by an order-free token signature (accents, case, punctuation, spacing
and word order ignored). Listings are counted per exact spelling first, so the Python
signature runs once per distinct spelling, and clusters are formed by a grouped
aggregate; no pairs of names are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.functions.names import condition_signature
from trialmart.plans.staging import staged_trial_records
from trialmart.plans.star import bridge_study_condition


def cluster_condition_names(bridge: DataFrame) -> DataFrame:
    """One row per spelling: its cluster key, the cluster's label (most listed spelling,
    ties to the smallest), the spelling's listings and the cluster's size and listings."""
    spellings = bridge.groupBy("condition_name").agg(F.count(F.lit(1)).alias("listings"))
    keyed = spellings.withColumn("cluster_key", condition_signature(F.col("condition_name")))
    keyed = keyed.withColumn("cluster_key", F.coalesce("cluster_key", F.col("condition_name")))
    clusters = keyed.groupBy("cluster_key").agg(
        F.min_by("condition_name", F.struct(F.negative("listings"), "condition_name")).alias("cluster_label"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.sum("listings").cast("long").alias("cluster_listings"))
    return (keyed.join(clusters, "cluster_key")
            .select("condition_name", "cluster_key", "cluster_label", "listings", "cluster_size", "cluster_listings"))


def run_cluster_condition_names(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_condition_names(bridge_study_condition(staged_trial_records(spark, folder)))
