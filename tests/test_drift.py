"""Field and type reports of made-up landed lines."""

from __future__ import annotations

from pyspark.sql.types import StructType

from trialmart.sources.drift import landed_schema


def test_paths_and_types_against_the_declared_layout(spark):
    # Made-up lines, some of them deliberately broken.
    lines = [
        ("a", 1, '﻿{"id": 1, "tags": ["x", null, [2.0]], "sub": {"Id": true}} \r'),
        ("a", 1, '﻿{"id": 1, "tags": ["x", null, [2.0]], "sub": {"Id": true}} \r'),
        ("a", 2, ' {"id": 1e3, "tags": [], "new": {}}'),
        ("a", 3, '{"id": 5} {"id": 6}'),
        ("a", 4, '{"id": 5'),
        ("a", 5, '[{"id": 5}]'),
        ("a", 6, '{"id": NaN}'),
        ("a", 7, ""),
        ("b", 1, '{"id": 123456789012345678901234567890, "id": 2}'),
        ("b", 2, "{}"),
        ("b", 3, None),
        ("b", 4, '{"\\ud800": 1}'),
        ("b", 5, '{"id": ' + "[" * 200_000 + "]" * 200_000 + "}"),
    ]
    declared = StructType.fromDDL("id BIGINT, tags ARRAY<STRING>, sub STRUCT<id: BOOLEAN>")
    got = landed_schema(spark.createDataFrame(lines, "file_name string, line_no long, line string"), declared).collect()
    assert sorted(tuple(r) for r in got) == [
        ("?", "integer", 1, 1, False),
        ("id", "integer", 2, 3, True),
        ("id", "number", 1, 1, True),
        ("new", "object", 1, 1, False),
        ("sub", "object", 1, 1, True),
        ("sub.Id", "boolean", 1, 1, False),
        ("tags", "array", 2, 2, True),
        ("tags[]", "array", 1, 1, True),
        ("tags[]", "null", 1, 1, True),
        ("tags[]", "string", 1, 1, True),
        ("tags[][]", "number", 1, 1, False),
    ]
