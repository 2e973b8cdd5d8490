"""Exact copies by sorting contents.

Texts are range-partitioned by splitters that Spark samples from them, so that equal ones meet in one
range. Within it they are sorted, neighbours are compared in full, and of equal ones the smallest
identifier stays. White space is normalised first.

A splitter is the first characters of a text with a hash of the whole, which keeps the sample small
where texts are long. A text with more copies than ``_part_rows`` allows is cut into parts by
document, so that no task holds all of them; the parts' few results are brought together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmart.session import cut_lineage

# Characters of a text that its splitter has.
SPLITTER_CHARS = 16
# Texts that are cut into parts, at most, and the copies that a part has in small tables, about.
CUT_TEXTS = 100_000
PART_ROWS = 1_000


def normalised(text: str = "text") -> F.Column:
    """The text with every run of white space as one space; null counts as empty.

    Plain replacements work on bytes; the pattern, which is slow, only meets texts that have several spaces in a row.
    """
    spaced = F.coalesce(F.col(text).cast("string"), F.lit(""))
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def _part_rows(rows: int) -> int:
    """Copies of a text from which on it is cut: so many that at most ``CUT_TEXTS`` texts of a table have them."""
    return max(PART_ROWS, -(-rows // CUT_TEXTS))


def copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs``.

    ``keep_id`` is the smallest doc_id among the documents of the same normalised text, which stays.
    Rows without a doc_id come after all others. Where a row is repeated, one of its copies stays. An
    empty table gives an empty result; texts of any length are compared whole; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("body")).withColumn("hash", F.xxhash64("body"))
    often = cut_lineage(texts.groupBy("hash").count().where(F.col("count") > PART_ROWS))
    part_rows = _part_rows(docs.count()) if not often.isEmpty() else PART_ROWS
    cut = often.where(F.col("count") > part_rows).select("hash", F.ceil(F.col("count") / part_rows).alias("parts"))
    placed = (texts.join(F.broadcast(cut), "hash", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("head", F.left("body", F.lit(SPLITTER_CHARS))))
    # Sorted by the columns of the ranges first, so that the groups need no shuffle of their own.
    order = ["head", "hash", "part", "body"]
    member = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    groups = (placed.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
              .groupBy(*order).agg(F.array_sort(F.collect_list(member)).alias("members"), F.max("parts").alias("parts"))
              .select(F.sha2("body", 256).alias("text_sha256"), "part", "members", F.size("members").cast("long").alias("group_size"),
                      F.when(F.col("parts") > 1, F.col("body")).alias("cut_text")))
    groups = cut_lineage(groups)
    whole = Window.partitionBy("cut_text")
    first = F.col("members")[0]
    merged = (groups.where("cut_text IS NOT NULL").select("text_sha256", "part", "cut_text", "group_size", first.alias("first"))
              .select("text_sha256", "part", F.min("first").over(whole).alias("all_first"), F.sum("group_size").over(whole).alias("all_size"),
                      (F.row_number().over(whole.orderBy("first", "part")) == 1).alias("leads")))
    joined = groups.join(F.broadcast(merged), ["text_sha256", "part"], "left")
    return (joined.select(F.posexplode("members").alias("place", "member"), F.coalesce("all_first", first)["doc_id"].alias("keep_id"),
                          F.coalesce("all_size", "group_size").alias("group_size"), F.coalesce("leads", F.lit(True)).alias("leads"), "text_sha256")
            .select("member.doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("place") == 0)).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].cast("long").alias("own_id"), F.sha2(normalised(), 256).alias("own_text"))
    same = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text"))
    return own.join(stay, same, "left_semi").dropDuplicates(["own_id", "own_text"]).select("row.*")
