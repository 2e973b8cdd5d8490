"""Deterministic Bernoulli sampling from a hash of a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform_from_key(key: Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_SCALE)) / F.lit(float(_SCALE))


def bernoulli_keep(key: Column, fraction: float, seed: int) -> Column:
    return uniform_from_key(key, seed) < F.lit(fraction)
