"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1
_STEPS = 1 << 20


def held_out(key: str = "doc_id"):
    """True for the third of documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of the key; all rows if there are fewer."""
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS)) < int(_STEPS * limit / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, y) of a bounded sample of labelled documents outside the held-out third.

    A document with several labels counts as positive if any of them is; null labels are
    ignored. Either label gets at most half of ``limit``, so that the rarer one is well covered.
    The sampled labels are few small rows, so they are broadcast and the texts stay in place.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("y")))
    sample = bounded_sample(known.where("y = 1"), limit // 2).unionByName(bounded_sample(known.where("y <> 1"), limit // 2))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(sample), "doc_id"))


def within_chars(rows: DataFrame, most: int) -> DataFrame:
    """Those of a bounded number of labelled texts that have at most ``most`` characters in all, half of them for either label.

    Texts are taken whole, and the longest are left out first. Only ids and lengths are ordered.
    """
    sizes = rows.groupBy("doc_id", "y").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    upto = Window.partitionBy(F.col("y") == 1).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    short = sizes.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") <= most // 2).select("doc_id")
    return rows.join(F.broadcast(short), "doc_id", "left_semi")
