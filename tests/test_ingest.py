"""Paged listing, landed lines and landing files."""

from __future__ import annotations

import json

import pytest

from tests.conftest import data_dir
from trialmart.sources.pages import ChainBrokenError, audit_chains, chain_studies, good_pages, parse_pages
from trialmart.sources.tables import API_PAGES, read_table


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, chain, tok, f"2024-01-01 00:00:{i:02d}", status, body) for i, (chain, tok, status, body) in enumerate(rows)],
        "page_id bigint, chain string, page_token string, fetched_at string, http_status int, body string",
    ).selectExpr("page_id", "chain", "page_token", "cast(fetched_at as timestamp) fetched_at", "http_status", "body")


def _body(ids, next_token=None):
    studies = [{"protocolSection": {"identificationModule": {"nctId": i}}} for i in ids]
    body = {"studies": studies}
    if next_token is not None:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def test_walk_follows_tokens_retries_and_duplicates(spark):
    pages = _pages(spark, [
        ("a", None, 503, '{"error": "unavailable"}'),
        ("a", None, 200, _body(["A1", "A2", "A3"], "t1")),
        ("a", "t1", 200, '{"studies": [{"protocolSection"'),          # truncated, retried below
        ("a", "t1", 200, _body(["A4", "A5", "A6"], "t2")),
        ("a", "t2", 200, _body(["A7", "A8", "A9"], "")),
        ("a", "t2", 200, _body(["A7", "A8", "A9"], "")),               # fetched twice
        ("a", "orphan", 200, _body(["X1"])),                            # never reached
        ("b", None, 200, _body(["B1"])),
    ])
    rows = chain_studies(spark, pages).collect()
    assert sorted(r.nct_id for r in rows) == ["A1", "A2", "A3", "A4", "A5", "A6", "A7", "A8", "A9", "B1"]
    capped = chain_studies(spark, pages, cap=4).collect()
    # The cap is checked before each page: 3 < 4 takes the second page whole, 6 >= 4 stops.
    assert sorted(r.nct_id for r in capped if r.chain == "a") == ["A1", "A2", "A3", "A4", "A5", "A6"]
    audit = {r.chain: r for r in audit_chains(spark, pages).collect()}
    assert audit["a"].responses == 7 and audit["a"].error_responses == 1 and audit["a"].bad_bodies == 1
    assert audit["a"].duplicate_pages == 1 and audit["a"].pages_reached == 3
    assert audit["a"].studies_reached == 9 and audit["a"].complete
    assert audit["b"].pages_reached == 1 and audit["b"].complete


def test_walk_fails_on_missing_token(spark):
    pages = _pages(spark, [
        ("a", None, 200, _body(["A1"], "t1")),
        ("a", "t1", 500, '{"error": "server"}'),
    ])
    with pytest.raises(ChainBrokenError):
        chain_studies(spark, pages).collect()
    audit = audit_chains(spark, pages).collect()[0]
    assert audit.pages_reached == 1 and not audit.complete


def test_long_chain_walk(spark):
    n = 37
    rows = [("c", None if i == 0 else f"t{i}", 200, _body([f"S{i}"], f"t{i + 1}" if i < n - 1 else None))
            for i in range(n)]
    got = chain_studies(spark, _pages(spark, rows)).collect()
    assert sorted(r.nct_id for r in got) == sorted(f"S{i}" for i in range(n))


def _fits(value, data_type):
    from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructType
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            _fits(value[f.name], f.dataType) for f in data_type.fields if f.name in value)
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(_fits(v, data_type.elementType) for v in value)
    if isinstance(data_type, StringType):
        return isinstance(value, str)
    if isinstance(data_type, LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(data_type, BooleanType):
        return isinstance(value, bool)
    if isinstance(data_type, DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return True


def test_prefix_sums_match_running_totals(spark):
    from trialmart.operators.sequences import prefix_sums
    rows = [("a", i, i % 4) for i in range(23)] + [("b", 0, 5), ("b", 1, 7)]
    df = spark.createDataFrame(rows, "chain string, step bigint, n bigint")
    got = {(r.chain, r.step): r.prefix for r in prefix_sums(df, ["chain"], "step", "n").collect()}
    running = {}
    for chain, step, n in sorted(rows):
        running[chain] = running.get(chain, 0) + n
        assert got[(chain, step)] == running[chain]


def test_a_page_must_be_one_object(spark):
    pages = _pages(spark, [("c", None, 200, body) for body in (" " + _body(["N1"]), _body(["N1"]) + " x", _body(["N1"]) + "{}", _body(["N1"]))])
    from trialmart.sources.pages import parse_pages
    assert [r.good for r in parse_pages(pages).orderBy("page_id").collect()] == [True, False, False, True]


def test_the_walk_moves_no_page_contents(spark):
    """Responses are picked by ids and tokens alone."""
    nodes = good_pages(parse_pages(read_table(spark, data_dir("odd"), API_PAGES)))
    plan = nodes._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [part.split("Arguments")[0] for part in plan.split("\n\n") if part.split("\n")[0].endswith("Exchange")]
    assert moved and not any("studies#" in part.replace("n_studies#", "") or "body#" in part for part in moved)
