"""Interval merging and coverage counts against a brute-force count over points."""

from __future__ import annotations

import random

from trialmart.operators.intervals import coverage_counts, merge_intervals


def test_coverage_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in range(40):
        for _ in range(rng.randint(1, 4)):
            lo = rng.randint(-5, 60)
            rows.append((f"k{key}", lo, lo + rng.randint(0, 15)))
    rows.append(("k0", 200, 210))  # entirely after the grid
    df = spark.createDataFrame(rows, "key string, lo long, hi long")
    merged = merge_intervals(df, "key", "lo", "hi")
    got = {r.point: r.covering for r in coverage_counts(spark, merged, "lo", "hi", 0, 50, "point", "covering").collect()}
    for point in range(0, 51):
        expected = len({k for k, lo, hi in rows if lo <= point <= hi})
        assert got[point] == expected, point


def test_merge_joins_overlapping_and_touching(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 4, 6), ("a", 10, 12), ("a", 11, 20), ("b", 5, 5)],
                               "key string, lo long, hi long")
    got = sorted(tuple(r) for r in merge_intervals(df, "key", "lo", "hi").collect())
    assert got == [("a", 1, 6), ("a", 10, 20), ("b", 5, 5)]
