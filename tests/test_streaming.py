"""Streaming jobs: results equal the batch definitions, across several micro-batches
and across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.conftest import data_dir
from trialmart.operators.nested import path
from trialmart.plans import reports
from trialmart.plans.curation import current_documents
from trialmart.plans.staging import stage_studies
from trialmart.session import new_run_dir
from trialmart.sources.storage import list_dirs
from trialmart.sources.tables import read_trial_records
from trialmart.streaming import current, landed

def _parts(spark, folder, parts):
    """``trial_records`` in ``parts`` frames, by landing number."""
    raw = read_trial_records(spark, folder)
    edges = [-1, *raw.approxQuantile("record_id", [i / parts for i in range(1, parts)], 0.0), float("inf")]
    return [raw.where((raw.record_id > low) & (raw.record_id <= high)) for low, high in zip(edges, edges[1:])]


def _rows(df):
    return sorted(map(str, df.collect()))


def _assert_as_rebuilt(spark, root, landed_so_far):
    """Tables and reports equal those built anew from all documents landed so far."""
    staged = stage_studies(current_documents(landed_so_far.where(path(current.NCT_ID).isNotNull())), keep=current.VERSION[1:]).cache()
    models = {name: model(staged) for name, model in current.MODELS.items()}
    for name, expected in models.items():
        assert _rows(current.current_model(spark, root, name).select(*expected.columns)) == _rows(expected), name
    found = {name: [r for r in current.current_reports(spark, root).collect() if r.report == name] for name in reports.REPORT_ORDER}
    by_type = reports.trials_by_type_and_phase(models["fact_study"]).collect()
    assert sorted(map(str, [(*r.labels, r.trial_count, r.rnk) for r in found["trials_by_type_and_phase"]])) == sorted(str((*r, None)) for r in by_type)
    top = reports.top_conditions(models["bridge_study_condition"]).collect()
    assert {(r.rnk, *r.labels, r.trial_count) for r in found["top_conditions"]} == {tuple(r) for r in top}
    countries = reports.trials_by_country(models["bridge_study_country"]).collect()
    assert {(*r.labels, r.trial_count, r.rnk, r.pct_of_total) for r in found["trials_by_country"]} == {tuple(r) for r in countries}


def _files(root):
    return {os.path.join(at, name) for at, _, names in os.walk(root.removeprefix("file:")) for name in names}


def test_tables_and_reports_equal_a_rebuild_after_every_batch(spark):
    """Newer documents land first, so that later batches hold old versions too; every batch is run twice."""
    parts, root = _parts(spark, data_dir("odd"), 3), new_run_dir(spark, "current-studies")
    landed_so_far = None
    for number, part in enumerate([parts[2], parts[0], parts[1]]):
        current.apply_batch(spark, part, number, root, buckets=8)
        before = _files(root)
        current.apply_batch(spark, part, number, root, buckets=8)
        assert _files(root) == before
        landed_so_far = part if landed_so_far is None else landed_so_far.unionAll(part)
        if number == 1:
            assert len(current.merge_batches(spark, root, buckets=8)) == 2
        _assert_as_rebuilt(spark, root, landed_so_far)


def test_a_batch_rewrites_only_its_buckets(spark):
    raw, root = read_trial_records(spark, data_dir("odd")), new_run_dir(spark, "current-studies")
    one = raw.where(path(current.NCT_ID).isNotNull()).limit(1).collect()
    current.apply_batch(spark, raw, 0, root, buckets=8)
    newer = spark.createDataFrame(one, raw.schema).withColumns({"record_id": F.lit(10**9), "landed_at": F.to_timestamp(F.lit("2100-01-01"))})
    newer = newer.withColumn("protocolSection", F.col("protocolSection").withField("statusModule.lastUpdatePostDateStruct.date", F.lit("2099-12-31")))
    current.apply_batch(spark, newer, 1, root, buckets=8)
    model = f"{root}/model"
    assert len(list_dirs(spark, f"{model}/{0:012d}/fact_study")) == 8 and len(list_dirs(spark, f"{model}/{1:012d}/fact_study")) == 1
    _assert_as_rebuilt(spark, root, raw.unionByName(newer))


def test_a_batch_writes_only_changed_studies(spark):
    parts, root = _parts(spark, data_dir("odd"), 3), new_run_dir(spark, "current-studies")
    for number, part in enumerate(parts):
        current.apply_batch(spark, part, number, root, buckets=2)
        folder = f"{root}/model/{number:012d}"
        assert spark.read.parquet(f"{folder}/fact_study").count() == spark.read.parquet(f"{folder}/changed").count() > 0


def test_an_interrupted_merge_or_batch_has_no_effect(spark):
    parts, root = _parts(spark, data_dir("odd"), 2), new_run_dir(spark, "current-studies")
    for number, part in enumerate(parts):
        current.apply_batch(spark, part, number, root)
    expected = _rows(current.current_studies(spark, root))
    # A fact table without the report changes, which are written last, as a stop would leave it.
    for name in (f"{1:012d}-merged", f"{2:012d}"):
        current.current_model(spark, root, "fact_study").limit(3).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{root}/model/{name}/fact_study")
        assert _rows(current.current_studies(spark, root)) == expected
    current.merge_batches(spark, root)
    assert _rows(current.current_studies(spark, root)) == expected


def test_stream_merges_its_folders_and_resumes(spark):
    source, root = new_run_dir(spark, "landing"), new_run_dir(spark, "current-studies")
    parts = _parts(spark, data_dir("odd"), 4)

    def stream():
        return landed.landed_stream(spark, f"{source}/*", name="part-*", files_per_batch=1)
    for number, part in enumerate(parts[:3]):
        part.coalesce(1).write.parquet(f"{source}/{number}")
    current.refresh_current_studies(spark, stream(), root, merge_every=2)
    parts[3].coalesce(1).write.parquet(f"{source}/3")
    current.refresh_current_studies(spark, stream(), root, merge_every=2)
    assert len(list_dirs(spark, f"{root}/model")) < 4
    _assert_as_rebuilt(spark, root, read_trial_records(spark, data_dir("odd")))


def test_streams_read_single_files_and_folders(spark, sf_dir):
    raw = read_trial_records(spark, sf_dir)
    parts = new_run_dir(spark, "as-folder")
    raw.repartition(3).write.parquet(f"{parts}/trial_records.parquet")
    for folder in (sf_dir, parts):
        days = landed.run_stream_landed_counts_by_day(spark, folder)
        assert days.agg({"n_records": "sum"}).first()[0] == raw.count()
        checked = landed.run_stream_validate_records(spark, folder)
        assert checked.count() == raw.count()
        assert checked.where("valid").count() == raw.where(F.size(landed.validation_reasons()) == 0).count()


def test_validation_keeps_no_documents_in_memory(spark, monkeypatch):
    kept = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    landed.run_stream_validate_records(spark, data_dir("odd"))
    assert not kept
