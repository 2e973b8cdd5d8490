"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-rotations (random signs and fast Hadamard transforms) turn a vector, and its bucket is the
signed axis that it then lies nearest to. Every table has a rotation of its own. A query probes
the axes nearest to it in each table, and exact inner products rank what it finds. Vectors of
different lengths are first put on a sphere by one more component, which leaves the order of inner
products as it is. Each sphere takes lengths down to half its radius, as much shorter vectors would
all lie near its pole. Queries that find too few vectors are compared with all.

Buckets are cut into blocks of vectors and queries that meet pairwise, so that no task holds a
large bucket, and no candidate is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmart.session import cut_lineage

TABLES = 4
# Share of the signed axes that a query probes in each table.
PROBED = 0.28
# Vectors, or queries, of a bucket that one task compares at once.
BLOCK_ROWS = 8192


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width must be a power of two."""
    rng, width = np.random.default_rng(table), x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            step *= 2
    return x / width**1.5


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, numbered from 0 to twice the width."""
    turned = rotate(x, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argpartition(-both, count - 1, axis=1)[:, :count] if count < both.shape[1] else np.tile(np.arange(count), (len(x), 1))


def _on_sphere(x: np.ndarray, radius: np.ndarray, query: bool, width: int) -> np.ndarray:
    """Rows padded to ``width``; the first padded component lifts vectors shorter than their ``radius`` onto its sphere."""
    out = np.zeros((len(x), width))
    size = np.linalg.norm(x, axis=1)
    out[:, :x.shape[1]] = x / (size if query else radius)[:, None]
    if not query and width > x.shape[1]:
        out[:, x.shape[1]] = np.sqrt(np.maximum(0, 1 - (size / radius)**2))
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): vectors as doubles, without those that are null, zero, or hold null or non-finite numbers.

    Where lengths differ, the most frequent one counts; rows without an id take no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id IS NOT NULL AND v IS NOT NULL AND forall(v, e -> e IS NOT NULL AND NOT isnan(e) AND abs(e) < double('Infinity')) AND exists(v, e -> e <> 0)")
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (size.n if size else 0))


def search(vectors: DataFrame, is_query: F.Column, k: int = 20, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """(query_id, rank, vec_id, score): for every vector that ``is_query`` holds for, the k others of largest inner product found.

    Ranks start at 1, equal scores go by smaller vec_id, and scores are exact. Repeated rows of an
    id count once. Without vectors the result is empty.
    """
    rows = cut_lineage(usable(vectors).dropDuplicates(["vec_id"]).withColumn("is_query", F.coalesce(is_query, F.lit(False))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, e: total + e * e))
    shape = rows.agg(F.max(F.size("v")).alias("n"), F.max(length).alias("most"), F.min(length).alias("least"), F.count(F.lit(1)).alias("rows")).first()
    if shape.n is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    lifted = shape.least < 0.9999 * shape.most
    width = 1 << (shape.n + lifted - 1).bit_length() if shape.n + lifted > 1 else 1
    probes = max(1, round(2 * width * probed))

    def hashed(query: bool):
        def run(batches):
            for batch in batches:
                x = np.asarray(batch.column("v").flatten()).reshape(len(batch), -1)
                band = np.floor(np.log2(shape.most / np.linalg.norm(x, axis=1))).clip(0) if lifted else np.zeros(len(x))
                axes = np.stack([nearest_axes(_on_sphere(x, shape.most * 0.5**band, query, width), t, probes if query else 1) + 2 * width * t for t in range(tables)], axis=1).reshape(len(batch), -1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * axes.shape[1], pa.int32()), pa.array(axes.ravel().astype(np.int32)))
                yield pa.record_batch([batch.column("vec_id"), batch.column("v"), pa.array(band.astype(np.int32)), lists], ["vec_id", "v", "band", "buckets"])
        return run
    kind = "vec_id long, v array<double>, band int, buckets array<int>"
    stored = rows.select("vec_id", "v").mapInArrow(hashed(False), kind).select("vec_id", "v", "band", F.explode("buckets").alias("bucket"))
    asked = rows.where("is_query").select("vec_id", "v").mapInArrow(hashed(True), kind).select("vec_id", "v", F.explode("buckets").alias("bucket"))
    # One row per bucket, of which there are bands x tables x signed axes; queries probe all bands.
    blocks = F.broadcast(_blocks(stored, "n_stored", "band", "bucket").join(_blocks(asked, "n_asked", "bucket"), "bucket"))
    found = cut_lineage(_ranked(stored.join(blocks, ["band", "bucket"]), asked.join(blocks, "bucket"), k))
    served = found.groupBy("query_id").count().where(F.col("count") >= min(k, shape.rows - 1)).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(rows.where("is_query").select("vec_id", "v").join(served, "vec_id", "left_anti"))
    if not (n_short := short.count()):
        return found
    whole = [F.lit(0).alias("band"), F.lit(0).alias("bucket"), F.lit(-(-shape.rows // BLOCK_ROWS)).cast("long").alias("n_stored"), F.lit(-(-n_short // BLOCK_ROWS)).cast("long").alias("n_asked")]
    again = _ranked(rows.select("vec_id", "v", *whole), short.select("vec_id", "v", *whole), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionAll(again)


def _blocks(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))


def _ranked(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k best of the vectors that share a bucket with each query; every block of the one meets every block of the other."""
    own, other = "pmod(xxhash64(vec_id), {})", "explode(sequence(0L, {} - 1))"
    keys = ["band", "bucket", "a", "b"]
    stored = stored.select("vec_id", "v", "band", "bucket", F.expr(own.format("n_stored")).alias("a"), F.expr(other.format("n_asked")).alias("b"))
    # Named anew, as both sides may have the column from one table.
    asked = asked.select("vec_id", "v", F.col("band").alias("band"), "bucket", F.expr(own.format("n_asked")).alias("b"), F.expr(other.format("n_stored")).alias("a"))
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_best_of(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best_of(k: int):
    """Each query's k best of a block of vectors, by exact inner products summed in one order for all."""
    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        ids, queries = stored["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        out = []
        if len(ids) and len(queries):
            x, q = (np.asarray(t["v"].combine_chunks().flatten()).reshape(len(t), -1) for t in (stored, asked))
            for at in range(0, len(q), 512):
                part = queries[at:at + 512]
                near = q[at:at + 512] @ x.T
                near[part[:, None] == ids] = -np.inf
                least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
                # Rounding differs within a product of matrices, so near ties are kept until they are summed exactly.
                row, column = np.nonzero((near >= (least - 1e-9 * np.abs(least))[:, None] if len(ids) > k else near > -np.inf) & (near > -np.inf))
                score = (q[at + row] * x[column]).sum(axis=1)
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                out.append((part[row[rank < k]], ids[column[rank < k]], score[rank < k]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))
    return run
