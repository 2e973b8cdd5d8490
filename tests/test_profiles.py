"""Profiles and lookups over landed documents, held against plain Python."""

from __future__ import annotations

from tests.conftest import data_dir
from trialmart.plans import analytics, checks, curation
from trialmart.plans.staging import DATE_FIELDS, stage_studies, staged_trial_records
from trialmart.plans.star import dim_country
from trialmart.sources.tables import COUNTRY_CODES, read_table, read_trial_records


def _text(record, dotted):
    for name in dotted.split("."):
        record = None if record is None else record[name]
    return record


def _documents(spark):
    """Raw documents with their staged rows, matched by the record id."""
    raw = read_trial_records(spark, data_dir("odd"))
    staged = {r.record_id: r for r in stage_studies(raw, keep=("record_id",)).collect()}
    return [(r, staged[r.record_id]) for r in raw.collect()]


def test_date_profile(spark):
    rows = {r.field: tuple(r)[1:] for r in analytics.run_date_quality_profile(spark, data_dir("odd")).collect()}
    documents = _documents(spark)
    assert set(rows) == set(DATE_FIELDS)
    for name, source in DATE_FIELDS.items():
        pairs = [(_text(raw, source), staged[name]) for raw, staged in documents]
        assert rows[name] == (sum(t is None for t, _ in pairs), sum(d is not None for _, d in pairs),
                              sum(t is not None and len(t) == 7 for t, _ in pairs), sum(t is not None and d is None for t, d in pairs))


def test_row_rules(spark):
    expected = dict.fromkeys(["negative_duration", "completion_before_primary", "negative_enrollment", "results_without_post_date", "unparsed_start_date"], 0)
    for raw, s in _documents(spark):
        expected["negative_duration"] += bool(s.start_date and s.completion_date and s.completion_date < s.start_date)
        expected["completion_before_primary"] += bool(s.completion_date and s.primary_completion_date and s.completion_date < s.primary_completion_date)
        expected["negative_enrollment"] += (s.enrollment_count or 0) < 0
        expected["results_without_post_date"] += s.has_results is True and s.results_first_post_date is None
        expected["unparsed_start_date"] += s.start_date is None and _text(raw, DATE_FIELDS["start_date"]) is not None
    assert {r.rule: r.violations for r in checks.custom_predicate_checks(spark, data_dir("odd")).collect()} == expected


def test_country_codes_match_exact_names(spark):
    codes = {}
    for r in read_table(spark, data_dir("odd"), COUNTRY_CODES).collect():
        codes[r.country_name] = min(r.country_code, codes.get(r.country_name, r.country_code))
    countries = [r.country for r in dim_country(staged_trial_records(spark, data_dir("odd"))).collect()]
    rows = curation.run_enrich_country_codes(spark, data_dir("odd")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((c, codes.get(c)) for c in countries), key=str)
