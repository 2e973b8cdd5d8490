"""Data-quality checks.

Each check yields its violations as a DataFrame (empty means pass) and a one-row
summary ``relation, column_name, test_name, failures, passed``. ``run_checks`` unions
the summaries, collects only those few rows, and raises ``QualityGateError`` when any
check fails so that later steps (reports, exports) are never reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_COLUMNS = ["relation", "column_name", "test_name", "failures", "passed"]


class QualityGateError(RuntimeError):
    """Raised when a gate finds failing checks; carries the check rows."""

    def __init__(self, message: str, results: DataFrame | None = None, rows=None):
        super().__init__(message)
        self.results = results
        self.rows = rows or []


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_col: str = "n_records") -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str],
                               count_col: str = "n_records") -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact text), with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_col)))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; repeats kept."""
    parent_keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(parent_keys, child[column] == parent_keys["_parent_key"], "left_anti"))


def _summary(relation: str, column: str, test: str, failures: DataFrame) -> DataFrame:
    """Wrap a one-column ``failures`` aggregate into a check row."""
    return failures.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.lit(test).alias("test_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def not_null_checks(df: DataFrame, relation: str, columns: Sequence[str]) -> list[DataFrame]:
    """Null counts for several columns of one relation in a single aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return [_summary(relation, c, "not_null", counts.select(F.col(c).alias("failures")))
            for c in columns]


def counted_null_checks(spark: SparkSession, relation: str, nulls: Mapping[str, int]) -> list[DataFrame]:
    """Check rows for NULLs that were counted before, such as while the relation was written."""
    one = spark.range(0, 1, 1, 1)
    return [_summary(relation, c, "not_null", one.select(F.lit(n).alias("failures"))) for c, n in nulls.items()]


def unique_check(df: DataFrame, relation: str, column: str) -> DataFrame:
    failures = unique_violations(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return _summary(relation, column, "unique", failures)


def accepted_values_check(df: DataFrame, relation: str, column: str, values: Sequence[str]) -> DataFrame:
    failures = accepted_values_violations(df, column, values).agg(F.count(F.lit(1)).alias("failures"))
    return _summary(relation, column, "accepted_values", failures)


def relationships_check(child: DataFrame, relation: str, column: str,
                        parent: DataFrame, field: str) -> DataFrame:
    failures = relationship_violations(child, column, parent, field).agg(F.count(F.lit(1)).alias("failures"))
    return _summary(relation, column, "relationships", failures)


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, checks).select(*CHECK_COLUMNS)


@dataclass
class GateResult:
    rows: list
    passed: bool


def run_checks(checks: Sequence[DataFrame] | DataFrame, raise_on_failure: bool = True) -> GateResult:
    """Evaluate the checks, collect their few summary rows and gate on them."""
    results = checks if isinstance(checks, DataFrame) else union_checks(checks)
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed and raise_on_failure:
        names = ", ".join(f"{r['test_name']}({r['relation']}.{r['column_name']})={r['failures']}" for r in failed)
        raise QualityGateError(f"{len(failed)} data check(s) failed: {names}", results, rows)
    return GateResult(rows=rows, passed=not failed)
