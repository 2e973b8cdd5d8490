"""Changes between versions and overdue results, held against plain Python over staged rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from tests.conftest import data_dir
from trialmart.plans.changes import overdue_results, study_changes
from trialmart.plans.staging import ARRAY_COLUMNS, stage_studies
from trialmart.sources.tables import read_trial_records


def _versions(spark):
    """Staged rows of each study, oldest version first, with the landing time of the last document."""
    raw = read_trial_records(spark, data_dir("odd"))
    rows = [r.asDict(recursive=True) for r in stage_studies(raw, keep=("record_id", "landed_at")).collect()]
    studies = defaultdict(list)
    for row in rows:
        if row["nct_id"] is not None:
            studies[row["nct_id"]].append(row)
    for versions in studies.values():
        versions.sort(key=lambda r: (r["last_update_post_date"] or dt.date.min, r["landed_at"], r["record_id"]))
    return raw, studies, max(r["landed_at"] for r in rows)


def _text(value):
    return None if value is None else str(value).lower() if isinstance(value, bool) else str(value)


def test_changes_match_plain_python(spark):
    raw, studies, _ = _versions(spark)
    expected = set()
    for nct_id, versions in studies.items():
        for old, new in zip(versions, versions[1:]):
            for name in set(new) - {"nct_id", "record_id", "landed_at"}:
                if new[name] == old[name]:
                    continue
                if name in ARRAY_COLUMNS:
                    before, after = (Counter(json.dumps(e, sort_keys=True) for e in r[name] or []) for r in (old, new))
                    expected.add((nct_id, new["record_id"], name, None, None, (after - before).total(), (before - after).total()))
                else:
                    expected.add((nct_id, new["record_id"], name, _text(old[name]), _text(new[name]), None, None))
    rows = study_changes(raw).collect()
    assert expected and len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_lists_count_repeats_and_ignore_order(spark):
    def document(record_id, conditions):
        ident, status = {"nctId": "NCT1"}, {"lastUpdatePostDateStruct": {"date": f"2020-01-0{record_id}"}}
        return (record_id, dt.datetime(2020, 1, record_id), {"identificationModule": ident, "statusModule": status, "conditionsModule": {"conditions": conditions}}, None)
    schema = read_trial_records(spark, data_dir("odd")).schema
    lists = [["a", "a", "b"], ["b", "a", "a"], ["a", None, "c"], None, [], []]
    raw = spark.createDataFrame([document(i + 1, c) for i, c in enumerate(lists)], schema)
    found = {r.record_id: (r.added, r.removed) for r in study_changes(raw).collect() if r.column_name == "conditions"}
    assert found == {2: (0, 0), 3: (2, 2), 4: (0, 3), 5: (0, 0)}


def test_overdue_results_match_plain_python(spark):
    raw, studies, last = _versions(spark)
    today, expected = last.date(), set()
    for nct_id, versions in studies.items():
        r = versions[-1]
        done = r["primary_completion_date"]
        if (r["study_type"] != "INTERVENTIONAL" or not (r["is_fda_regulated_drug"] or r["is_fda_regulated_device"]) or done is None
                or r["primary_completion_date_type"] != "ACTUAL" or r["overall_status"] == "WITHDRAWN" or r["phases"] in ("PHASE1", "EARLY_PHASE1")
                or r["has_results"] or r["results_first_post_date"]):
            continue
        due = done.replace(year=done.year + 1, day=28 if (done.month, done.day) == (2, 29) else done.day)
        if due < today:
            expected.add((nct_id, r["lead_sponsor_name"], due, (today - due).days))
    rows = overdue_results(raw).collect()
    assert expected and len(rows) == len(expected) and {tuple(r) for r in rows} == expected
