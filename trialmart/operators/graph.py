"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins of an edge table with a per-node state table and cut the lineage
after every round (see ``trialmart.session.cut_lineage``), so a lost executor costs one
round and plans stay small. State is joined plainly: adaptive execution picks the join
from measured sizes and splits the partitions of very high-degree nodes. Both run until
they have converged.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges``: pairs of comparable ids in any direction; self-links keep a node without
    neighbours in the result, and pairs with a null are ignored. Returns (node, component).

    Each round first links every larger neighbour of a node to the smallest id around it,
    then every smaller one, until all nodes hang directly on the smallest of their component.
    The rounds grow with the logarithm of the component size, not with the longest path.
    Both steps keep at most one row per edge, and a hub is collapsed by a map-side minimum.
    """
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = cut_lineage(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = cut_lineage(larger)
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _fingerprint(links)
        if mark == before:
            return nodes.join(links, nodes.node == links.u, "left").select("node", F.coalesce("v", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and an order-free sum of their hashes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 5e-5, check_every: int = 2) -> DataFrame:
    """PageRank with uniform teleport; dangling nodes spread their score uniformly.

    ``nodes``: (node) ids; ``edges``: (src, dst) pairs given in both directions (an
    undirected graph). Scores sum to 1.

    With the dangling mass spread like the teleport vector, the scores equal the
    solution of the leaky system x = (1 - d)/N + d A D^-1 x rescaled to sum 1. For an
    undirected graph d A D^-1 has a real spectrum inside [-d, d], so the system is
    solved by Chebyshev semi-iteration: error shrinks by about 0.56 per round at
    d = 0.85 instead of 0.85 for plain power iteration, and a round needs no global
    sums (one join and one aggregation). Every round is checkpointed; iteration stops
    once the remaining error, bounded by d/(1-d) times the round's L1 change, is below
    ``rel_tol`` of the smallest possible score (1-d)/N.

    Nodes are numbered first, so that rounds move and store numbers instead of ids, which may be long texts.
    """
    edges = edges.select("src", "dst").distinct()
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    base = cut_lineage(nodes.select("node").distinct().join(degree.withColumnRenamed("src", "node"), "node", "left")
                       .select("node", F.coalesce("deg", F.lit(0)).alias("deg"), F.monotonically_increasing_id().alias("number")))
    n = base.count()
    teleport = (1.0 - damping) / n
    tol = rel_tol * teleport * (1.0 - damping) / damping
    numbered = lambda end: base.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number"))
    edges = cut_lineage(edges.join(numbered("src"), "src").join(numbered("dst"), "dst")
                        .select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")))
    state = base.select("number", "deg", F.lit(teleport).alias("x"), F.lit(0.0).alias("x_prev"))
    rho2 = damping * damping
    omega = 1.0
    for round_no in itertools.count(1):
        if round_no == 2:
            omega = 2.0 / (2.0 - rho2)
        elif round_no > 2:
            omega = 1.0 / (1.0 - rho2 * omega / 4.0)
        shares = state.where("deg > 0").select(F.col("number").alias("src"), (F.col("x") / F.col("deg")).alias("share"))
        # A shuffle join: the per-round state is one row per node, which grows with the graph.
        received = edges.join(shares, "src").groupBy("dst").agg(F.sum("share").alias("_in"))
        step = F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
        new_x = F.lit(omega) * (step - F.col("x_prev")) + F.col("x_prev") if round_no > 1 else step
        state = (state.join(received.withColumnRenamed("dst", "number"), "number", "left")
                 .select("number", "deg", new_x.alias("x"), F.col("x").alias("x_prev")))
        state = cut_lineage(state)
        if round_no % check_every == 0:
            change = state.agg(F.sum(F.abs(F.col("x") - F.col("x_prev")))).first()[0]
            if change < tol:
                break
    total = state.agg(F.sum("x")).scalar()
    return base.select("node", "number").join(state, "number").select("node", (F.col("x") / total).alias("rank"))
