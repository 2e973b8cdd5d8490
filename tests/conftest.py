"""Shared fixtures: one local Spark session.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from trialmart.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trialmart-tests-")
    session = build_session("local[4]", "trialmart-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    try:
        import pandas as pd
        if value is pd.NaT or (not isinstance(value, (str, bytes)) and pd.isna(value)):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "isoformat"):
        text = value.isoformat()
        return text.split("+")[0]
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _float_free(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5)
    return x == y


def _tolerant_equal(actual, expected):
    """Rows equal up to float rounding: group by the non-float values, then compare."""
    groups_a, groups_e = {}, {}
    for row in actual:
        groups_a.setdefault(repr(_float_free(row)), []).append(row)
    for row in expected:
        groups_e.setdefault(repr(_float_free(row)), []).append(row)
    if groups_a.keys() != groups_e.keys():
        return False
    for key, rows_a in groups_a.items():
        rows_e = groups_e[key]
        if len(rows_a) != len(rows_e):
            return False
        order = lambda r: tuple((v if isinstance(v, float) else 0.0) for v in r)
        for ra, re_ in zip(sorted(rows_a, key=order), sorted(rows_e, key=order)):
            if not all(_close(x, y) for x, y in zip(ra, re_)):
                return False
    return True


def assert_same_rows(actual, expected):
    """Multiset equality of two row lists (floats up to rounding), with a short diff."""
    a, e = Counter(actual), Counter(expected)
    if a != e and not _tolerant_equal(actual, expected):
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}")
