"""Build a value of a declared struct type from a few leaf columns.

Sources that carry only some fields of a document (flat CSV exports, partial feeds)
produce structs of exactly the declared layout, with NULL for every absent field, so
they union with fully landed documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def conform(leaves: Mapping[str, Column], schema: StructType, prefix: str = "") -> Column:
    """Struct of type ``schema`` whose dotted paths in ``leaves`` take the given columns."""
    fields = []
    for field in schema.fields:
        dotted = f"{prefix}{field.name}"
        fields.append(_value(leaves, field.dataType, dotted).alias(field.name))
    return F.struct(*fields)


def _value(leaves: Mapping[str, Column], data_type: DataType, dotted: str) -> Column:
    if dotted in leaves:
        return leaves[dotted].cast(data_type)
    if isinstance(data_type, StructType) and any(k.startswith(dotted + ".") for k in leaves):
        return conform(leaves, data_type, dotted + ".")
    return F.lit(None).cast(data_type)


def struct_array(values: Column, element: StructType, fields: Mapping[str, callable]) -> Column:
    """Array of ``element`` structs from an array column; ``fields`` maps element field
    names to functions of the source element."""
    def build(x):
        return F.struct(*[
            (fields[f.name](x).cast(f.dataType) if f.name in fields else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in element.fields])
    return F.transform(values, build)


def element_type(schema: StructType, dotted: str) -> StructType:
    data_type: DataType = schema
    for name in dotted.split("."):
        data_type = data_type[name].dataType
    assert isinstance(data_type, ArrayType)
    return data_type.elementType
