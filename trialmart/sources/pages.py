"""The registry's paged study listing.

A listing is a set of token chains: the first page of a chain is requested without a
token, and each response names the token of the next page (``nextPageToken``); a
missing or empty token ends the chain. Disjoint filters give independent chains, which
is where parallelism comes from.

Recorded responses (``api_pages``: chain, page_token, http_status, body, ...) are
processed entirely with DataFrames:

* ``parse_pages`` classifies each response and extracts its studies as JSON text;
* ``walk_chains`` follows the tokens from each chain's first page by pointer doubling:
  after round k every page within 2^k steps of its chain's first page is known, so a
  chain of L pages needs about log2(L) rounds of joins, whatever its length, and no
  chain is ever gathered into one task;
* ``chain_studies`` lands one row per study of every page reached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmart.operators.sequences import prefix_sums
from trialmart.session import cut_lineage
from trialmart.sources.ndjson import is_one_object

PAGE_BODY_SCHEMA = "studies ARRAY<STRING>, nextPageToken STRING"
HEAD = "\u0000first"


class ChainBrokenError(RuntimeError):
    """A reached page names a next token for which no good response exists."""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``studies`` (array of JSON text), ``next_token`` and ``good``.

    A response is good when its status is 200 and its body parses as a JSON object with
    a ``studies`` array.
    """
    parsed = F.from_json(F.col("body"), PAGE_BODY_SCHEMA)
    return (pages.withColumn("_parsed", parsed)
            .withColumn("studies", F.col("_parsed.studies"))
            .withColumn("next_token", F.col("_parsed.nextPageToken"))
            .withColumn("good", (F.col("http_status") == 200) & F.col("studies").isNotNull()
                        & is_one_object(F.col("body")))
            .drop("_parsed"))


def study_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``studies``: keep columns, position, nct_id, study_json."""
    exploded = pages.select(*keep, F.posexplode("studies").alias("position", "study_json"))
    nct = F.get_json_object(F.col("study_json"), "$.protocolSection.identificationModule.nctId")
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           nct.alias("nct_id"), "study_json")


def unpack_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(studies of every good 200 response, rejected 200 responses)."""
    parsed = parse_pages(pages.where(F.col("http_status") == 200))
    studies = study_rows(parsed.where("good"), ["page_id"])
    rejected = parsed.where(~F.col("good")).select("page_id", "chain", "page_token", "fetched_at", "body")
    return studies, rejected


def good_pages(parsed: DataFrame) -> DataFrame:
    """One good response per (chain, token), the earliest fetched among duplicates, without its contents."""
    token = F.coalesce(F.concat(F.lit("t:"), "page_token"), F.lit(HEAD))
    keyed = parsed.where("good").select("page_id", "chain", "page_token", "fetched_at", token.alias("node"), F.size("studies").cast("long").alias("n_studies"),
                                        F.when(F.length("next_token") > 0, F.concat(F.lit("t:"), "next_token")).alias("succ"))
    first = Window.partitionBy("chain", "node").orderBy("fetched_at", "page_id")
    return keyed.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")


@dataclass
class ChainWalk:
    reached: DataFrame   # chain, node, step (0 for the first page)
    ends: DataFrame      # chain, end_node, broken (next token without a good response), cycle


def walk_chains(spark: SparkSession, nodes: DataFrame, checkpoint: bool = True) -> ChainWalk:
    """Pages reached from each chain's first page, with their step numbers.

    ``nodes`` has one row per (chain, node) with ``succ``, the node of the next page or
    NULL at the end. Rounds double the jump length; each round's results are
    checkpointed to cut the lineage.
    """
    links = nodes.select("chain", "node", "succ")
    known = links.select("chain", F.col("node").alias("succ"))
    jumps = (links.where(F.col("succ").isNotNull()).join(known, ["chain", "succ"], "left_semi")
             .select("chain", "node", F.col("succ").alias("target")))
    reached = links.where(F.col("node") == HEAD).select("chain", "node", F.lit(0).cast("long").alias("step"))
    span = 1
    while True:
        moved = (reached.join(jumps, ["chain", "node"])
                 .select("chain", F.col("target").alias("node"), (F.col("step") + span).alias("step")))
        fresh = moved.join(reached, ["chain", "node"], "left_anti")
        if checkpoint:
            fresh = cut_lineage(fresh)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh)
        if checkpoint:
            reached = cut_lineage(reached)
        jumps = (jumps.alias("a").join(jumps.alias("b"), (F.col("a.chain") == F.col("b.chain"))
                                       & (F.col("a.target") == F.col("b.node")))
                 .select(F.col("a.chain").alias("chain"), F.col("a.node").alias("node"),
                         F.col("b.target").alias("target")))
        if checkpoint:
            jumps = cut_lineage(jumps)
        span *= 2
    tail = reached.groupBy("chain").agg(F.max_by("node", "step").alias("node"))
    ends = (tail.join(links, ["chain", "node"])
            .join(known.withColumn("_known", F.lit(True)), ["chain", "succ"], "left")
            .select("chain", F.col("node").alias("end_node"), "succ",
                    (F.col("succ").isNotNull() & F.col("_known").isNull()).alias("broken"),
                    (F.col("succ").isNotNull() & F.col("_known").isNotNull()).alias("cycle")))
    return ChainWalk(reached=reached, ends=ends)


def apply_cap(reached_pages: DataFrame, cap: int | None) -> DataFrame:
    """Keep pages while the studies taken before them are fewer than ``cap``.

    The cap is checked before each page, so the last page is taken whole. Running
    totals along each chain come from a parallel prefix sum over the page steps.
    """
    if cap is None:
        return reached_pages
    totals = prefix_sums(reached_pages.select("chain", "step", "n_studies"), ["chain"], "step", "n_studies", "_through")
    kept = totals.where(F.col("_through") - F.col("n_studies") < cap).select("chain", "step")
    return reached_pages.join(kept, ["chain", "step"], "left_semi")


def reached_pages(spark: SparkSession, pages: DataFrame, cap: int | None = None,
                  checkpoint: bool = True) -> tuple[DataFrame, DataFrame]:
    """(good pages reached by each chain's walk with their step, chain ends); contents are left out."""
    nodes = good_pages(parse_pages(pages))
    walk = walk_chains(spark, nodes.select("chain", "node", "succ"), checkpoint=checkpoint)
    pages_reached = nodes.join(walk.reached, ["chain", "node"])
    return apply_cap(pages_reached, cap), walk.ends


def chain_studies(spark: SparkSession, pages: DataFrame, cap: int | None = None,
                  fail_on_broken: bool = True, checkpoint: bool = True) -> DataFrame:
    """One row per study element of each page reached: chain, page_token, position,
    nct_id, study_json. Raises ``ChainBrokenError`` when a reached page names a token
    without a good response."""
    reached, ends = reached_pages(spark, pages, cap, checkpoint)
    if fail_on_broken:
        broken = ends.where("broken").select("chain", "succ").limit(5).collect()
        if broken:
            raise ChainBrokenError(f"no good response for reached token(s): {[tuple(r) for r in broken]}")
    # The contents join last, so that no step of the walk moves them.
    contents = parse_pages(pages).where("good").select("page_id", "studies")
    return study_rows(contents.join(reached.select("page_id", "chain", "page_token"), "page_id"), ["chain", "page_token"])


def audit_chains(spark: SparkSession, pages: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per chain: responses, errors, bad bodies, duplicate good pages, pages and studies
    reached, and whether the walk ended on a page without a next token."""
    parsed = parse_pages(pages)
    counts = parsed.groupBy("chain").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("http_status") != 200).alias("error_responses"),
        F.count_if((F.col("http_status") == 200) & ~F.col("good")).alias("bad_bodies"),
        F.count_if(F.col("good")).alias("_good"),
        F.countDistinct(F.when(F.col("good"), F.coalesce(F.concat(F.lit("t:"), "page_token"), F.lit(HEAD))))
        .alias("_good_tokens"))
    reached, ends = reached_pages(spark, pages, None, checkpoint)
    walked = reached.groupBy("chain").agg(F.count(F.lit(1)).alias("pages_reached"),
                                          F.sum("n_studies").alias("studies_reached"))
    complete = ends.select("chain", F.col("succ").isNull().alias("complete"))
    return (counts.join(walked, "chain", "left").join(complete, "chain", "left")
            .select("chain", "responses", "error_responses", "bad_bodies",
                    (F.col("_good") - F.col("_good_tokens")).alias("duplicate_pages"),
                    F.coalesce("pages_reached", F.lit(0)).cast("long").alias("pages_reached"),
                    F.coalesce("studies_reached", F.lit(0)).cast("long").alias("studies_reached"),
                    F.coalesce("complete", F.lit(False)).alias("complete")))
