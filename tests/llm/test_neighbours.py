"""Recall of the search against brute force, exact scores, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from trialmart.llm.neighbours import search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(x, k):
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k], scores


def recall(spark, x, k=10):
    rows = search(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA), F.col("vec_id") % 10 == 0, k).collect()
    best, scores = brute(x, k)
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in rows)
    assert len(rows) == k * len(range(0, len(x), 10))
    return np.mean([r.vec_id in best[r.query_id] for r in rows])


def test_recall_on_unit_vectors_and_on_others(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 32)).astype(np.float32)
    assert recall(spark, x / np.linalg.norm(x, axis=1, keepdims=True)) >= 0.9
    assert recall(spark, x * rng.uniform(0.2, 3, (2000, 1)).astype(np.float32)) >= 0.9


def test_small_tables_give_all_others_and_one_long_vector_hides_none(spark):
    rng = np.random.default_rng(2)
    few = [(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(15, 32)))]
    assert search(spark.createDataFrame(few, SCHEMA), F.lit(True), 20).count() == 15 * 14
    x = rng.normal(size=(2000, 32)).astype(np.float32)
    x[5] *= 1000
    assert recall(spark, x) >= 0.9


def test_ties_go_to_the_smaller_id_and_odd_vectors_take_no_part(spark):
    one = [1.0, 2.0, 0.5]
    rows = [(i, one, 0) for i in range(6)] + [(0, one, 0), (7, None, 0), (8, [0.0] * 3, 0), (9, [1.0, None, 1.0], 0), (10, [float("nan")] * 3, 0), (11, [1.0], 0), (None, one, 0), (12, [], 0)]
    got = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 2, 3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(2, 1, 0, 5.25), (2, 2, 1, 5.25), (2, 3, 3, 5.25)]


def test_empty_table(spark):
    assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
