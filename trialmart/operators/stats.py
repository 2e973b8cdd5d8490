"""Exact and approximate order statistics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_rank(column: str, fraction: float) -> Column:
    """Smallest value v with at least ``fraction`` of the group's non-NULL values <= v.

    Spark's discrete percentile keeps a value -> count map per group, which is merged
    across partial aggregates, so memory grows with distinct values, not with rows.
    """
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_quantiles(column: str, fractions: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles with rank error about 1/accuracy of the group size."""
    return F.percentile_approx(F.col(column), fractions, accuracy)
