"""Publishing, report export and the full refresh job.

The full refresh lands the listing, replaces the raw table, publishes the staging and
intermediate layers, gates on the twelve declared checks and only then builds and
exports the reports. Staging is published once and every later model reads the
published table, so documents are parsed a single time however many models fan out.
Missing values are counted while the tables are written, so the gate doesn't read them for that.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trialmart.operators.quality import CHECK_COLUMNS, QualityGateError, run_checks
from trialmart.plans import reports, star
from trialmart.plans.checks import REQUIRED_COLUMNS, NullCounts, intermediate_layer_checks, quality_gate_checks, staging_layer_checks
from trialmart.plans.ingest import ingest_pages, load_raw_studies
from trialmart.plans.staging import stage_studies, staged_trial_records
from trialmart.session import new_run_dir
from trialmart.sources.sinks import export_csv, file_lines, publish, publish_counting_nulls, relation_sizes
from trialmart.sources.tables import API_PAGES, read_table

INTERMEDIATE = ["fact_study", "dim_date", "dim_study_type", "dim_condition", "dim_intervention", "dim_country",
                "bridge_study_condition", "bridge_study_intervention", "bridge_study_country"]
MARTS = ["trials_by_type_and_phase", "top_conditions", "trials_by_country"]


def intermediate_models(spark: SparkSession, stg: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact_study": star.fact_study(stg),
        "dim_date": star.dim_date(spark),
        "dim_study_type": star.dim_study_type(stg),
        "dim_condition": star.dim_condition(stg),
        "dim_intervention": star.dim_intervention(stg),
        "dim_country": star.dim_country(stg),
        "bridge_study_condition": star.bridge_study_condition(stg),
        "bridge_study_intervention": star.bridge_study_intervention(stg),
        "bridge_study_country": star.bridge_study_country(stg),
    }


def mart_models(spark: SparkSession) -> dict[str, DataFrame]:
    """Reports built from the published intermediate layer."""
    table = lambda name: spark.table(f"intermediate.{name}")
    return {
        "trials_by_type_and_phase": reports.trials_by_type_and_phase(table("fact_study")),
        "top_conditions": reports.top_conditions(table("bridge_study_condition")),
        "trials_by_country": reports.trials_by_country(table("bridge_study_country")),
    }


def _publish_checked(models: dict[str, DataFrame], layer: str, root: str) -> NullCounts:
    """Publish the models of a layer; returns the NULLs of those with required columns."""
    counts = {name: publish_counting_nulls(model, layer, name, REQUIRED_COLUMNS.get(name, ()), root) for name, model in models.items()}
    return {name: nulls for name, nulls in counts.items() if nulls}


def publish_staging_and_intermediate(spark: SparkSession, stg: DataFrame, root: str) -> NullCounts:
    """Publish staging, then every intermediate model built from the published staging; returns their NULLs in required columns."""
    staged = _publish_checked({"stg_study": stg}, "staging", root)
    return {**staged, **_publish_checked(intermediate_models(spark, spark.table("staging.stg_study")), "intermediate", root)}


def publish_marts(spark: SparkSession, root: str) -> None:
    for name, model in mart_models(spark).items():
        publish(model, "marts", name, root)


def publish_star_schema(spark: SparkSession, stg: DataFrame, root: str) -> DataFrame:
    """Publish every layer and report (layer, relation, row_count) of each relation."""
    publish_staging_and_intermediate(spark, stg, root)
    publish_marts(spark, root)
    published = ([("staging", "stg_study")] + [("intermediate", n) for n in INTERMEDIATE]
                 + [("marts", n) for n in MARTS])
    return relation_sizes(spark, published)


report_sort_order = reports.report_order


def export_reports(spark: SparkSession, marts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as one CSV file (replacing earlier files); return their lines."""
    parts = []
    for name, df in marts.items():
        location = f"{folder.rstrip('/')}/{name}"
        export_csv(df.select(*reports.REPORT_ORDER[name]), location, report_sort_order(name))
        parts.append(file_lines(spark, location, name))
    return reduce(DataFrame.unionByName, parts)


def full_refresh(spark: SparkSession, pages: DataFrame, root: str, cap: int | None = None) -> list:
    """Run the whole job under ``root``; returns the twelve check rows.

    Raises ``QualityGateError`` (after writing the check rows) when any check fails, in
    which case no report is built or exported.
    """
    landing = f"{root}/landing"
    ingest_pages(spark, pages, landing, cap=cap)
    raw = load_raw_studies(spark, landing)
    publish(raw, "raw", "raw_studies", root)
    nulls = publish_staging_and_intermediate(spark, stage_studies(spark.table("raw.raw_studies")), root)
    gate = run_checks(quality_gate_checks(published_table(spark), nulls), raise_on_failure=False)
    spark.createDataFrame(gate.rows, quality_schema()).write.mode("overwrite").parquet(f"{root}/checks")
    if not gate.passed:
        failed = sum(not r["passed"] for r in gate.rows)
        raise QualityGateError(f"{failed} data check(s) failed; reports not built", rows=gate.rows)
    publish_marts(spark, root)
    marts = {name: spark.table(f"marts.{name}") for name in MARTS}
    export_reports(spark, marts, f"{root}/reports").count()
    return gate.rows


def published_table(spark: SparkSession) -> Callable[[str], DataFrame]:
    """Published staging and intermediate tables by name."""
    return lambda name: spark.table(f"{'staging' if name == 'stg_study' else 'intermediate'}.{name}")


def quality_gate(spark: SparkSession, stg: DataFrame, root: str) -> list:
    """Publish staging and the star schema, and check what was published; returns the twelve check rows.

    Raises ``QualityGateError``, which carries the rows, when any check fails.
    """
    nulls = publish_staging_and_intermediate(spark, stg, root)
    return run_checks(quality_gate_checks(published_table(spark), nulls)).rows


def build_layer_by_layer(spark: SparkSession, stg: DataFrame, root: str) -> list[tuple]:
    """Publish and check one layer after the other; returns (layer, *check row) of each layer built.

    After a layer that fails, no later one is built.
    """
    def staging() -> NullCounts:
        return _publish_checked({"stg_study": stg}, "staging", root)

    def intermediate() -> NullCounts:
        return _publish_checked(intermediate_models(spark, spark.table("staging.stg_study")), "intermediate", root)

    rows = []
    for layer, build, checks in (("staging", staging, staging_layer_checks), ("intermediate", intermediate, intermediate_layer_checks)):
        result = run_checks(checks(published_table(spark), build()), raise_on_failure=False)
        rows += [(layer, *[r[c] for c in CHECK_COLUMNS]) for r in result.rows]
        if not result.passed:
            return rows
    publish_marts(spark, root)
    return rows


def quality_schema() -> str:
    return "relation string, column_name string, test_name string, failures bigint, passed boolean"


# Entry points over a source folder ------------------------------------------------

def run_publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return publish_star_schema(spark, staged_trial_records(spark, folder), new_run_dir(spark, "warehouse"))


def run_export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_trial_records(spark, folder)
    marts = {
        "trials_by_type_and_phase": reports.trials_by_type_and_phase(star.fact_study(stg)),
        "top_conditions": reports.top_conditions(star.bridge_study_condition(stg)),
        "trials_by_country": reports.trials_by_country(star.bridge_study_country(stg)),
    }
    return export_reports(spark, marts, new_run_dir(spark, "reports"))


def run_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve check rows of the gate; those of a failed one too."""
    try:
        rows = quality_gate(spark, staged_trial_records(spark, folder), new_run_dir(spark, "gate"))
    except QualityGateError as failure:
        rows = failure.rows
    return spark.createDataFrame([tuple(r[c] for c in CHECK_COLUMNS) for r in rows], quality_schema())


def per_layer_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    rows = build_layer_by_layer(spark, staged_trial_records(spark, folder), new_run_dir(spark, "layers"))
    return spark.createDataFrame(rows, f"layer string, {quality_schema()}")


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve check rows of a full refresh; a failed gate still returns its rows."""
    root = new_run_dir(spark, "refresh")
    try:
        rows = full_refresh(spark, read_table(spark, folder, API_PAGES), root)
    except QualityGateError as failure:
        rows = failure.rows
    return spark.createDataFrame([tuple(r[c] for c in CHECK_COLUMNS) for r in rows], quality_schema())
