"""Sinks: published relations in layer namespaces and CSV report files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# CSV conventions of exported reports: quotes doubled inside quoted fields, the empty
# string written as "", NULL as an empty unquoted field, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def warehouse_root(spark: SparkSession) -> str:
    """Where published layers live: a fixed folder below the shared folder."""
    from trialmart.session import shared_dir
    return f"{shared_dir(spark)}/warehouse"


def publish_and_read(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Publish ``df`` as ``layer.name`` in the shared warehouse and return the stored table."""
    return df.sparkSession.table(publish(df, layer, name))


def ensure_namespace(spark: SparkSession, layer: str, root: str | None = None) -> None:
    """Create the layer's namespace if missing, storing its tables below ``root``."""
    location = f" LOCATION '{root.rstrip('/')}/{layer}.db'" if root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{location}")


def publish(df: DataFrame, layer: str, name: str, root: str | None = None) -> str:
    """Replace ``layer.name`` with the rows of ``df``; republishing never appends.

    Each publication is written to a folder of its own, to which the table is then pointed in one step. So
    readers always find the table, frames that read an earlier one stay readable, and another
    application can publish again. Only if the columns have changed is the table dropped and created anew.
    """
    spark = df.sparkSession
    ensure_namespace(spark, layer, root)
    table, location = f"`{layer}`.`{name}`", f"{(root or warehouse_root(spark)).rstrip('/')}/{layer}.db/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    if spark.catalog.tableExists(f"{layer}.{name}") and spark.table(table).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        return table
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{layer}.{name}", location, "parquet")
    return table


def publish_counting_nulls(df: DataFrame, layer: str, name: str, columns: Sequence[str], root: str | None = None) -> dict[str, int]:
    """Publish ``df`` as ``publish`` does, and count the NULLs of ``columns`` while its rows are written.

    The counts need no scan of their own. Each written partition counts once, however often its task was tried.
    """
    if not columns:
        publish(df, layer, name, root)
        return {}
    seen = Observation()
    publish(df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), layer, name, root)
    return {c: seen.get.get(c) or 0 for c in columns}


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str, root: str | None = None) -> str:
    """Expose a query over published tables as the persistent view ``layer.name``.

    Views are re-evaluated on every read, like the lightweight layers of a warehouse;
    use ``publish`` when a relation is read often enough to be worth storing.
    """
    ensure_namespace(spark, layer, root)
    view = f"`{layer}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
    return view


def relation_sizes(spark: SparkSession, published: list[tuple[str, str]]) -> DataFrame:
    """(layer, relation, row_count) of published tables, as one lazy union."""
    parts = [spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "row_count")
             for layer, name in published]
    return reduce(DataFrame.unionByName, parts)


def export_csv(df: DataFrame, location: str, order: list[Column]) -> None:
    """Write ``df`` as one CSV file with a header, rows in ``order``, replacing earlier output.

    Only for small results such as reports: all rows go to one task for the sort.
    """
    (df.repartition(1).sortWithinPartitions(*order)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(location))


def file_lines(spark: SparkSession, location: str, label: str) -> DataFrame:
    """(report, line_no, line) for the single data file written below ``location``."""
    whole = spark.read.text(location, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n"))
                         .alias("pos", "line"))
    return lines.select(F.lit(label).alias("report"), (F.col("pos") + 1).cast("long").alias("line_no"), "line")
