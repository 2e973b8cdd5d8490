"""Studies of the listing that are landed because they are new or changed."""

from __future__ import annotations

import json

from tests.conftest import data_dir
from trialmart.session import new_run_dir
from trialmart.sources.tables import API_PAGES, read_table
from trialmart.streaming.listing import land_changed_studies, page_stream


def _expected(pages):
    """Plain Python over all pages at once."""
    known, landed = {}, set()
    for page in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        try:
            studies = json.loads(page.body)["studies"] if page.http_status == 200 else []
        except (ValueError, KeyError, TypeError):
            continue
        for position, study in enumerate(studies):
            nct_id = ((study.get("protocolSection") or {}).get("identificationModule") or {}).get("nctId")
            if nct_id is None or known.get(nct_id) != study:
                landed.add((page.page_id, position, nct_id, page.fetched_at, "changed" if nct_id is not None and nct_id in known else "new"))
            if nct_id is not None:
                known[nct_id] = study
    return landed


def test_batches_and_a_stop_make_no_difference(spark):
    pages = read_table(spark, data_dir("odd"), API_PAGES)
    rows = sorted(pages.collect(), key=lambda p: (p.fetched_at, p.page_id))
    source, root = new_run_dir(spark, "pages"), new_run_dir(spark, "changed-studies")
    third = -(-len(rows) // 3)
    for number in range(3):
        part = rows[number * third:(number + 1) * third]
        spark.createDataFrame(part, pages.schema).coalesce(1).write.parquet(f"{source}/{number}")
        # The first two parts wait for one run, the last arrives after it has stopped.
        if number:
            landed = land_changed_studies(spark, page_stream(spark, f"{source}/*", "part-*", files_per_batch=1), root)
    found = landed.collect()
    assert len(found) == len({(r.page_id, r.position) for r in found}) and {tuple(r) for r in found} == _expected(rows)
    assert spark.read.text(f"{root}/studies").count() == len(found)


def test_only_the_value_of_a_document_counts(spark):
    study = '{"protocolSection":{"identificationModule":{"nctId":"N1","briefTitle":%s}}%s}'
    bodies = [study % ('"é"', ""), (study % ('"\\u00e9"', "")).replace(":", " : "), '{"protocolSection":{"identificationModule":{"briefTitle":"é","nctId":"N1"}}}',
              study % ('"É"', ""), study % ('"É"', ',"hasResults":null'), study % ('"é"', "")]
    rows = [(i, "c", None, f"2024-01-01 00:00:0{i}", 200, f'{{"studies":[{body}]}}') for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id bigint, chain string, page_token string, fetched_at string, http_status int, body string")
    source = new_run_dir(spark, "pages")
    pages.withColumn("fetched_at", pages.fetched_at.cast("timestamp")).coalesce(1).write.parquet(f"{source}/api_pages.parquet")
    landed = land_changed_studies(spark, page_stream(spark, source), new_run_dir(spark, "changed-studies"))
    assert sorted((r.page_id, r.change) for r in landed.collect()) == [(0, "new"), (3, "changed"), (4, "changed"), (5, "changed")]
