"""Operators over nested documents: flattening struct paths and unnesting arrays.

Struct field access on a NULL parent yields NULL, so flattening never fails on missing
modules. Unnesting uses ``explode``/``posexplode`` (not the ``_outer`` forms): NULL and
empty arrays produce no rows, which Catalyst turns into a pushed-down size filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def path(dotted: str) -> Column:
    """Column for a dotted struct path such as ``protocolSection.designModule.studyType``."""
    parts = dotted.split(".")
    column = F.col(parts[0])
    for name in parts[1:]:
        column = column.getField(name)
    return column


def flatten(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """One column per entry: ``alias -> dotted path or Column``, in mapping order."""
    return df.select(*[
        (path(source) if isinstance(source, str) else source).alias(alias)
        for alias, source in mapping.items()
    ])


def unnest(df: DataFrame, array: str | Column, alias: str, keep: Iterable[str] = (),
           position: str | None = None, drop_null: bool = False) -> DataFrame:
    """One row per element of ``array``, carrying the ``keep`` columns.

    With ``position`` the 0-based element index is kept as well. ``drop_null`` removes
    NULL elements.
    """
    array_col = F.col(array) if isinstance(array, str) else array
    keep = list(keep)
    if position:
        out = df.select(*keep, F.posexplode(array_col).alias(position, alias))
        out = out.withColumn(position, F.col(position).cast("int"))
    else:
        out = df.select(*keep, F.explode(array_col).alias(alias))
    if drop_null:
        out = out.where(F.col(alias).isNotNull())
    return out


def unnest_structs(df: DataFrame, array: str | Column, fields: Mapping[str, str],
                   keep: Iterable[str] = (), position: str | None = None) -> DataFrame:
    """One row per struct element, with selected element fields as columns.

    ``fields`` maps an output name to a dotted path inside the element. NULL elements
    give rows whose fields are all NULL. The fields are taken from the array before it is
    exploded: only then does the scan leave out the element's other fields.
    """
    source = F.col(array) if isinstance(array, str) else array
    columns = [reduce(Column.getField, inner.split("."), source).alias(alias) for alias, inner in fields.items()]
    keep = list(keep)
    exploded = unnest(df, F.arrays_zip(*columns), "_element", keep=keep, position=position)
    return exploded.select(*keep, *([position] if position else []), *[F.col("_element").getField(alias).alias(alias) for alias in fields])
