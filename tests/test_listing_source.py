"""The live listing source, driven by recorded page files (made up for the test)."""

from __future__ import annotations

import io
import json
import os
import urllib.error

import pytest

from trialmart.session import new_run_dir
from trialmart.sources.listing import RegistryListingReader, RegistryListingSource, register


def _write_chain(root, index, pages):
    folder = os.path.join(root, str(index))
    os.makedirs(folder)
    for token, ids, next_token in pages:
        body = {"studies": [{"protocolSection": {"identificationModule": {"nctId": i}}} for i in ids]}
        if next_token:
            body["nextPageToken"] = next_token
        with open(os.path.join(folder, f"{token or '_first'}.json"), "w") as f:
            json.dump(body, f)


@pytest.fixture()
def pages_dir(spark):
    root = new_run_dir(spark, "listing").replace("file:", "")
    _write_chain(root, 0, [(None, ["A1", "A2", "A3"], "t1"), ("t1", ["A4", "A5", "A6"], "t2"),
                           ("t2", ["A7", "A8", "A9"], None)])
    _write_chain(root, 1, [(None, ["B1"], "u1")])  # u1 was never recorded
    return root


def _read(spark, pages_dir, filters, **options):
    register(spark)
    reader = spark.read.format("registry_listing").option("filters", json.dumps(filters)).option("pagesDir", pages_dir)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def test_reads_a_chain(spark, pages_dir):
    rows = _read(spark, pages_dir, ["f0"]).collect()
    assert [r.nct_id for r in sorted(rows, key=lambda r: (r.page_token or "", r.position))] == \
        ["A1", "A2", "A3", "A4", "A5", "A6", "A7", "A8", "A9"]
    assert {r.chain for r in rows} == {"f0"}


def test_cap_is_checked_before_each_page(spark, pages_dir):
    rows = _read(spark, pages_dir, ["f0"], cap="4").collect()
    assert sorted(r.nct_id for r in rows) == ["A1", "A2", "A3", "A4", "A5", "A6"]


def test_missing_page_fails(spark, pages_dir):
    with pytest.raises(Exception):
        _read(spark, pages_dir, ["f0", "f1"]).collect()


def test_timeouts_and_lost_connections_are_retried(monkeypatch):
    answers = [TimeoutError("slow"), urllib.error.URLError("reset"), urllib.error.HTTPError("u", 503, "busy", {}, None), io.BytesIO(b'{"studies": [{}]}')]

    def answer(*args, **kwargs):
        now = answers.pop(0)
        if isinstance(now, Exception):
            raise now
        return now
    monkeypatch.setattr("urllib.request.urlopen", answer)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    reader = RegistryListingReader({"url": "http://registry.example", "filters": '["f"]'})
    assert len(list(reader.read(reader.partitions()[0]))) == 1
    answers += [urllib.error.HTTPError("u", 404, "missing", {}, None), io.BytesIO(b"{}")]
    with pytest.raises(urllib.error.HTTPError):
        list(reader.read(reader.partitions()[0]))
    assert len(answers) == 1


def test_a_stopped_stream_goes_on_with_the_next_day(spark):
    """Each request is answered by one made-up study that is named after it, without a network."""
    class Answers(RegistryListingReader):
        def _fetch(self, partition, token):
            return {"studies": [{"protocolSection": {"identificationModule": {"nctId": partition.chain}}}]}

    class Source(RegistryListingSource):
        @classmethod
        def name(cls):
            return "answered_listing"

        def reader(self, schema):
            return Answers(self.options)
    spark.dataSource.register(Source)
    root = new_run_dir(spark, "changed-listing")

    def run(until):
        stream = (spark.readStream.format("answered_listing").option("filters", '["a=1",""]').option("since", "2024-01-01")
                  .option("changed", "days={first}..{last}").option("until", until).load())
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint").start(f"{root}/studies")
        query.processAllAvailable()
        query.stop()
        return sorted(r.nct_id for r in spark.read.parquet(f"{root}/studies").collect())
    first = ["a=1&days=2024-01-01..2024-01-02", "days=2024-01-01..2024-01-02"]
    assert run("2024-01-02") == first
    assert run("2024-01-02") == first
    assert run("2024-01-05") == sorted([*first, "a=1&days=2024-01-03..2024-01-05", "days=2024-01-03..2024-01-05"])
