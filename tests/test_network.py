"""Graph operators against brute-force answers computed in the test."""

from __future__ import annotations

import re

import numpy as np

from trialmart.operators import graph
from trialmart.operators.graph import connected_components, pagerank
from trialmart.plans import network


def _brute_pagerank(nodes, edges, d=0.85):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {v: [] for v in nodes}
    for s, t in edges:
        out[s].append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[index[v]] for v in nodes if not out[v])
        new += d * dangling / n
        for v in nodes:
            for t in out[v]:
                new[index[t]] += d * r[index[v]] / len(out[v])
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return {v: r[index[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e", "lonely"]
    undirected = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("e", "d")]
    edges = undirected + [(t, s) for s, t in undirected]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame([(v,) for v in nodes], "node string"),
                                            spark.createDataFrame(edges, "src string, dst string")).collect()}
    expected = _brute_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - expected[v]) <= 1e-4 * expected[v]


def test_components_follow_long_chains_hubs_and_lone_nodes(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 230)] + [(7, 3), (3, 7)]
    edges = spark.createDataFrame([*chain, *hub, (500, 500), (None, 9)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, 7, *range(200, 230)]}, 500: 500}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_sponsor_components_match_union_find(spark, small_dir):
    from trialmart.sources.tables import read_trial_records
    raw = read_trial_records(spark, small_dir)
    sponsors, _, edges = network.sponsor_site_graph(raw)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sponsor_names = [r.sponsor for r in sponsors.collect()]
    for name in sponsor_names:
        find(("s", name))
    for e in edges.collect():
        a, b = find(("s", e.sponsor)), find(("t", e.site))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        names = sorted(m[1] for m in members if m[0] == "s")
        sites = sum(1 for m in members if m[0] == "t")
        for name in names:
            expected[name] = (names[0], len(names), sites)
    got = {r.lead_sponsor_name: (r.component, r.component_sponsors, r.component_sites)
           for r in network.sponsor_components(raw).collect()}
    assert got == expected


def test_pagerank_rounds_move_numbers_only(spark, monkeypatch):
    kept, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: kept.append(df.dtypes) or cut(df))
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    assert {r.node: round(r.rank, 6) for r in pagerank(edges.select("src").withColumnRenamed("src", "node"), edges).collect()} == {"a": 0.5, "b": 0.5}
    assert len(kept) > 2 and not any(kind == "string" for dtypes in kept[1:] for _, kind in dtypes)
