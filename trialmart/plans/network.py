"""The sponsor-site network: sponsors linked to the sites their studies list.

Nodes are lead sponsors (by exact name) and sites (distinct facility, city, country,
NULLs as values, facility required). An edge links a sponsor and a site when some
document of that sponsor lists that site; repeated edges count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.operators.graph import connected_components, pagerank
from trialmart.operators.nested import path, unnest_structs
from trialmart.session import cut_lineage
from trialmart.sources.tables import read_trial_records

SPONSOR = "protocolSection.sponsorCollaboratorsModule.leadSponsor.name"


def site_key() -> F.Column:
    """Exact, NULL-aware text key of the site in columns facility, city and country."""
    return F.to_json(F.struct(F.col("facility").alias("f"), F.col("city").alias("c"), F.col("country").alias("n")), {"ignoreNullFields": "false"})


def sponsor_site_graph(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sponsor nodes, site nodes, distinct sponsor-site edges)."""
    docs = raw.select(path(SPONSOR).alias("sponsor"), path("protocolSection.contactsLocationsModule.locations").alias("locations"))
    listed = unnest_structs(docs, "locations", {"facility": "facility", "city": "city", "country": "country"}, keep=["sponsor"])
    sites = listed.where(F.col("facility").isNotNull()).select("sponsor", site_key().alias("site"))
    sponsors = docs.select("sponsor").where(F.col("sponsor").isNotNull()).distinct()
    site_nodes = sites.select("site").distinct()
    edges = sites.where(F.col("sponsor").isNotNull()).distinct()
    return sponsors, site_nodes, edges


def sponsor_components(raw: DataFrame) -> DataFrame:
    """Per sponsor: its component (smallest sponsor name in it) and the component's
    numbers of sponsor and site nodes."""
    sponsors, _, edges = sponsor_site_graph(raw)
    own = sponsors.select(_sponsor_node().alias("src"), _sponsor_node().alias("dst"))
    labels = cut_lineage(connected_components(own.unionByName(edges.select(_sponsor_node().alias("src"), _site_node().alias("dst")))))
    is_sponsor = F.col("node").startswith("s:")
    sizes = labels.groupBy("component").agg(F.count_if(is_sponsor).alias("component_sponsors"), F.count_if(~is_sponsor).alias("component_sites"))
    return (labels.where(is_sponsor).join(sizes, "component")
            .select(F.expr("substring(node, 3)").alias("lead_sponsor_name"), F.expr("substring(component, 3)").alias("component"),
                    "component_sponsors", "component_sites"))


def _sponsor_node() -> F.Column:
    return F.concat(F.lit("s:"), "sponsor")


def _site_node() -> F.Column:
    """Sorts after every sponsor, so that a component is named by a sponsor."""
    return F.concat(F.lit("t:"), "site")


def sponsor_rank(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of sponsor nodes over the undirected sponsor-site network."""
    sponsors, site_nodes, edges = sponsor_site_graph(raw)
    nodes = sponsors.select(_sponsor_node().alias("node")).unionByName(site_nodes.select(_site_node().alias("node")))
    s, t = _sponsor_node(), _site_node()
    both = edges.select(s.alias("src"), t.alias("dst")).unionByName(edges.select(t.alias("src"), s.alias("dst")))
    ranks = pagerank(nodes, both, damping)
    return (ranks.where(F.col("node").startswith("s:"))
            .select(F.expr("substring(node, 3)").alias("lead_sponsor_name"), F.col("rank").alias("score")))


def sponsor_collaborations(raw: DataFrame) -> DataFrame:
    """(sponsor_a, sponsor_b, shared_sites) for sponsors that use a common site, each pair once.

    The rows joined are as many as all shared sites of all pairs; they are counted before the shuffle,
    and adaptive execution splits the join at a site with very many sponsors. A pair is shuffled once for every task
    that finds it, so sponsors are numbered first, and only counted pairs get their names.
    """
    sponsors, _, uses = sponsor_site_graph(raw)
    numbers = cut_lineage(sponsors.withColumn("number", F.monotonically_increasing_id()))
    numbered = uses.join(numbers, "sponsor")
    end = lambda name: numbered.select("site", F.col("number").alias(name))
    counted = end("a").join(end("b"), "site").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_sites"))
    named = lambda number, name: numbers.select(F.col("number").alias(number), F.col("sponsor").alias(name))
    return (counted.join(named("a", "name_a"), "a").join(named("b", "name_b"), "b")
            .select(F.least("name_a", "name_b").alias("sponsor_a"), F.greatest("name_a", "name_b").alias("sponsor_b"), "shared_sites"))


def run_sponsor_collaboration_network(spark: SparkSession, folder: str) -> DataFrame:
    return sponsor_collaborations(read_trial_records(spark, folder))


def run_facility_sponsor_components(spark: SparkSession, folder: str) -> DataFrame:
    return sponsor_components(read_trial_records(spark, folder))


def run_sponsor_site_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sponsor_rank(read_trial_records(spark, folder))
