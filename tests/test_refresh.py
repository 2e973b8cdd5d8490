"""Publishing, CSV export and the full refresh job."""

from __future__ import annotations

import os

from trialmart.plans import refresh, reports, star
from trialmart.plans.staging import staged_trial_records
from trialmart.session import new_run_dir
from trialmart.sources.sinks import publish


def _csv_line(values):
    """Expected CSV text of one row: quotes doubled, empty text as "", NULL as nothing."""
    fields = []
    for v in values:
        if v is None:
            fields.append("")
        elif isinstance(v, str):
            if v == "" or any(ch in v for ch in ',"\n\r'):
                fields.append('"' + v.replace('"', '""') + '"')
            else:
                fields.append(v)
        else:
            fields.append(str(v))
    return ",".join(fields)


def test_export_writes_reports_in_order(spark, sf_dir):
    lines = refresh.run_export_report_csv(spark, sf_dir).collect()
    stg = staged_trial_records(spark, sf_dir)
    expected_reports = {
        "top_conditions": reports.top_conditions(star.bridge_study_condition(stg)),
        "trials_by_country": reports.trials_by_country(star.bridge_study_country(stg)),
        "trials_by_type_and_phase": reports.trials_by_type_and_phase(star.fact_study(stg)),
    }
    for name, df in expected_reports.items():
        got = [r.line for r in sorted((r for r in lines if r.report == name), key=lambda r: r.line_no)]
        expected = [",".join(df.columns)] + [_csv_line(list(row)) for row in df.collect()]
        assert got == expected, name


def test_csv_quoting(spark):
    from pyspark.sql import functions as F
    from trialmart.sources.sinks import export_csv, file_lines
    # Made-up values covering commas, quotes, the empty string, NULL and padding.
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2), ("", 3), (None, 4), (" p ", 5)], "s string, n int")
    location = new_run_dir(spark, "csv-test")
    export_csv(df, location, [F.asc("n")])
    got = [r.line for r in file_lines(spark, location, "t").orderBy("line_no").collect()]
    assert got == ["s,n", '"a,b",1', '"q""x",2', '"",3', ",4", " p ,5"]


def test_publish_reports_sizes_and_replaces(spark, sf_dir):
    stg = staged_trial_records(spark, sf_dir)
    root = new_run_dir(spark, "warehouse-test")
    first = {r.relation: r.row_count for r in refresh.publish_star_schema(spark, stg, root).collect()}
    assert len(first) == 13
    assert first["stg_study"] == stg.count()
    assert first["dim_date"] == 7669
    second = {r.relation: r.row_count for r in refresh.publish_star_schema(spark, stg, root).collect()}
    assert first == second


def test_full_refresh_gates_reports(spark, sf_dir):
    from trialmart.operators.quality import QualityGateError
    from trialmart.sources.tables import read_table
    root = new_run_dir(spark, "refresh-test")
    pages = read_table(spark, sf_dir, "api_pages")
    try:
        rows = refresh.full_refresh(spark, pages, root)
        passed = True
    except QualityGateError as failure:
        rows, passed = failure.rows, False
    assert len(rows) == 12
    assert passed == all(r["passed"] for r in rows)
    reports_dir = os.path.join(root.replace("file:", ""), "reports")
    assert os.path.exists(reports_dir) == passed
    checks = spark.read.parquet(f"{root}/checks").count()
    assert checks == 12
    # A rerun over the same input and folder reuses the landing and gives the same rows.
    try:
        again = refresh.full_refresh(spark, pages, root)
    except QualityGateError as failure:
        again = failure.rows
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]
    assert spark.table("staging.stg_study").count() == spark.read.parquet(f"{root}/landing/study_rows").count()


def test_views_over_published_tables(spark, sf_dir):
    from trialmart.sources.sinks import publish, publish_view
    stg = staged_trial_records(spark, sf_dir)
    root = new_run_dir(spark, "views-test")
    publish(star.fact_study(stg), "intermediate", "fact_study", root)
    view = publish_view(spark, "marts", "study_count_by_status",
                        "SELECT overall_status, COUNT(*) AS n FROM intermediate.fact_study GROUP BY overall_status", root)
    assert spark.table(view).agg({"n": "sum"}).first()[0] == stg.count()


def test_full_refresh_exports_after_a_pass(spark):
    """Made-up listing pages holding the six hand-written studies: every check passes."""
    import json
    from trialmart.sources.sinks import file_lines
    from tests.test_fixture_studies import STUDIES
    first = json.dumps({"studies": [json.loads(s) for s in STUDIES[:3]], "nextPageToken": "t1"})
    second = json.dumps({"studies": [json.loads(s) for s in STUDIES[3:]]})
    pages = spark.createDataFrame(
        [(1, "all", None, "2024-01-01 00:00:00", 200, first), (2, "all", "t1", "2024-01-01 00:00:01", 200, second)],
        "page_id bigint, chain string, page_token string, fetched_at string, http_status int, body string",
    ).selectExpr("page_id", "chain", "page_token", "cast(fetched_at as timestamp) fetched_at", "http_status", "body")
    root = new_run_dir(spark, "refresh-pass")
    rows = refresh.full_refresh(spark, pages, root)
    assert len(rows) == 12 and all(r["passed"] for r in rows)
    lines = [r.line for r in file_lines(spark, f"{root}/reports/top_conditions", "t").orderBy("line_no").collect()]
    assert lines == ["rnk,condition_name,trial_count", "1,Asthma,3", "2,Diabetes,2", "3,asthma,1"]
    lines = [r.line for r in file_lines(spark, f"{root}/reports/trials_by_country", "t").orderBy("line_no").collect()]
    assert lines == ["country,trial_count,rnk,pct_of_total", "France,2,1,33.33", "Spain,2,1,33.33",
                     "Atlantis,1,3,16.67", '"Korea, Republic of",1,3,16.67']


def test_earlier_frames_stay_readable_after_publishing_again(spark):
    from trialmart.sources.sinks import publish
    root = new_run_dir(spark, "publish-twice")
    first = spark.table(publish(spark.range(3).toDF("n"), "scratch", "numbers", root))
    second = spark.table(publish(spark.range(5).selectExpr("id AS n", "'x' AS t"), "scratch", "numbers", root))
    assert first.count() == 3 and second.count() == 5 and second.columns == ["n", "t"]
    spark.sql("DROP TABLE scratch.numbers")  # as a new application that knows no table finds it
    spark.sql("DROP DATABASE scratch")
    assert spark.table(publish(spark.range(2).toDF("n"), "scratch", "numbers", root)).count() == 2


def test_a_table_is_replaced_without_being_missing(spark, monkeypatch):
    """With the same columns the table is pointed to its new folder, and never dropped."""
    root = new_run_dir(spark, "replaced")
    publish(spark.range(3), "scratch", "numbers", root)
    before, statements, run = spark.table("scratch.numbers"), [], spark.sql
    monkeypatch.setattr(spark, "sql", lambda text: statements.append(text) or run(text))
    publish(spark.range(5), "scratch", "numbers", root)
    assert not any("DROP" in text for text in statements)
    assert spark.table("scratch.numbers").count() == 5 and before.count() == 3
    publish(spark.range(2).selectExpr("id", "'x' AS name"), "scratch", "numbers", root)
    assert spark.table("scratch.numbers").columns == ["id", "name"]
