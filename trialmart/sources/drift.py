"""Fields and value types that landed JSON really has, held against the declared layout.

A new field, or one that changes its type, shows here before a load drops or refuses it.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialmart.sources.ndjson import clean_line
from trialmart.sources.schemas import raw_record_schema
from trialmart.sources.tables import LANDED_LINES, read_table

# The parser runs inside Python workers; see ``trialmart.functions.names``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number", list: "array", tuple: "object"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def values_by_path(line: str) -> Counter | None:
    """How many values of each (path, type) a line has; None if it isn't one complete JSON object.

    Objects are parsed as tuples of pairs, so that a repeated field counts each time. A line nested
    too deeply for the parser is as broken as any other.
    """
    try:
        document = json.loads(line, object_pairs_hook=tuple, parse_int=lambda digits: 0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, tuple):
        return None
    found, open_values = Counter(), [("", document)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            inner = [(f"{path}.{name}" if path else name, child) for name, child in value]
        else:
            inner = [(f"{path}[]", child) for child in value]
        for place, child in inner:
            found[place, _TYPES[type(child)]] += 1
            if isinstance(child, (tuple, list)):
                open_values.append((place, child))
    return found


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path and type of a batch, so that lines never leave their task."""
    for batch in batches:
        lines, values = Counter(), Counter()
        for line in batch["line"]:
            found = values_by_path(line)
            if found:
                lines.update(found.keys())
                values.update(found)
        # Half a surrogate pair can stand in an escaped name, but not in a text column.
        yield pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, lines[path, kind], n) for (path, kind), n in values.items()], columns=["path", "json_type", "n_lines", "n_values"])


def declared_paths(data_type: T.DataType, path: str = "") -> list[str]:
    """Paths of all fields and array elements below a declared type."""
    if isinstance(data_type, T.StructType):
        inner = [(f"{path}.{field.name}" if path else field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, T.ArrayType):
        inner = [(f"{path}[]", data_type.elementType)]
    else:
        inner = []
    return [found for place, kind in inner for found in (place, *declared_paths(kind, place))]


def landed_schema(lines: DataFrame, declared: T.StructType) -> DataFrame:
    """(path, json_type, n_lines, n_values, declared) for every path and type in ``lines``.

    ``lines``: (file_name, line_no, line); a line that was landed twice counts once, and lines that
    aren't one complete JSON object are left out. Paths join field names with dots, and ``[]`` stands
    for the elements of an array. ``declared`` ignores types: they show in ``json_type``.
    """
    once = lines.dropDuplicates(["file_name", "line_no"]).select(clean_line(F.col("line")).alias("line")).where("line IS NOT NULL")
    counts = (once.mapInPandas(_count_batches, "path string, json_type string, n_lines long, n_values long")
              .groupBy("path", "json_type").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_values").alias("n_values")))
    return counts.withColumn("declared", F.col("path").isin(declared_paths(declared)))


def report_landed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of the landed lines against the layout of the stored documents."""
    return landed_schema(read_table(spark, folder, LANDED_LINES), raw_record_schema())
