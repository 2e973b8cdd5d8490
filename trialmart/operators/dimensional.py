"""Dimensional-modelling operators: dimensions, bridges and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmart.operators.nested import unnest, unnest_structs


def dimension(df: DataFrame, keys: Sequence[str], required: Sequence[str] | None = None) -> DataFrame:
    """Distinct key tuples; rows with NULL in any ``required`` key are dropped.

    ``required`` defaults to all keys. Comparison is exact and NULLs compare equal,
    so a NULL in a non-required key is one member of its own.
    """
    required = list(keys) if required is None else list(required)
    out = df.select(*keys)
    for key in required:
        out = out.where(F.col(key).isNotNull())
    return out.distinct()


def array_dimension(df: DataFrame, array: str, alias: str) -> DataFrame:
    """Distinct non-NULL elements of a text array column."""
    return unnest(df, array, alias, drop_null=True).distinct()


def struct_array_dimension(df: DataFrame, array: str, fields: Mapping[str, str],
                           required: Sequence[str]) -> DataFrame:
    """Distinct tuples of element fields of a struct array, NULL required fields dropped."""
    return dimension(unnest_structs(df, array, fields), list(fields), required)


def bridge(df: DataFrame, parent_key: str, array: str, fields: Mapping[str, str] | None = None,
           alias: str | None = None, required: Sequence[str] = (), distinct: bool = False,
           dim: DataFrame | None = None) -> DataFrame:
    """Link each parent row to each element of ``array``.

    Text arrays take ``alias``; struct arrays take ``fields``. Elements with NULL in a
    ``required`` field give no row. When the dimension is built from the same rows, the
    join to it would only drop NULL keys, so it is skipped and the not-NULL filter is
    applied instead; pass ``dim`` to restrict links to a dimension the caller supplies.
    """
    if fields is None:
        linked = unnest(df, array, alias, keep=[parent_key])
        value_cols = [alias]
    else:
        linked = unnest_structs(df, array, fields, keep=[parent_key])
        value_cols = list(fields)
    for key in (required or value_cols):
        linked = linked.where(F.col(key).isNotNull())
    if dim is not None:
        condition = [linked[c] == dim[c] for c in value_cols]
        linked = linked.join(dim.select(*value_cols), condition, "left_semi")
    if distinct:
        linked = linked.distinct()
    return linked


def surrogate_key(dimension_name: str, keys: Sequence[str | Column]) -> Column:
    """Stable text key for a dimension member, a SHA-256 of its natural key.

    The natural key is encoded as a JSON array, so NULL and empty text differ and key
    boundaries cannot collide; the dimension name is hashed in so that equal natural keys
    in two dimensions get different keys.
    """
    columns = [F.col(k) if isinstance(k, str) else k for k in keys]
    encoded = F.to_json(F.array(*[c.cast("string") for c in columns]))
    return F.sha2(F.concat(F.lit(dimension_name + "\u0001"), encoded), 256)


def natural_key(keys: Sequence[str]) -> Column:
    return F.array(*[F.col(k).cast("string") for k in keys])
