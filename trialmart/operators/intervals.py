"""Interval operators: merging overlapping intervals per key and counting coverage.

Counting how many distinct keys cover each point of a fixed grid is done without
expanding intervals into points: overlapping intervals of one key are merged (a window
per key), each merged interval contributes +1 at its start and -1 after its end, and a
running sum over the (small) grid gives the coverage. Work is linear in the number of
intervals, whatever their lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Union of the integer intervals [lo, hi] per key; touching intervals are joined."""
    ordered = Window.partitionBy(key).orderBy(lo, hi)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.select(key, lo, hi).withColumn(
        "_starts", F.when(F.max(hi).over(before).isNull() | (F.col(lo) > F.max(hi).over(before) + 1), 1)
        .otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_starts").over(upto))
    return islands.groupBy(key, "_island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_island")


def coverage_counts(spark: SparkSession, merged: DataFrame, lo: str, hi: str,
                    first: int, last: int, point: str = "point", count: str = "covering") -> DataFrame:
    """For every integer point in [first, last]: how many (merged) intervals cover it."""
    clipped = (merged.select(F.greatest(F.col(lo), F.lit(first)).alias("_lo"),
                             F.least(F.col(hi), F.lit(last)).alias("_hi"))
               .where(F.col("_lo") <= F.col("_hi")))
    deltas = (clipped.select(F.col("_lo").alias(point), F.lit(1).alias("_d"))
              .unionByName(clipped.select((F.col("_hi") + 1).alias(point), F.lit(-1).alias("_d")))
              .groupBy(point).agg(F.sum("_d").alias("_d")))
    grid = spark.range(first, last + 1).select(F.col("id").alias(point))
    running = Window.orderBy(point).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(F.broadcast(deltas.where(F.col(point) <= last)), point, "left")
            .select(point, F.coalesce(F.sum(F.coalesce("_d", F.lit(0))).over(running), F.lit(0))
                    .cast("long").alias(count)))
