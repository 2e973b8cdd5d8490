"""How filters of a corpus interact: what each removes in every order, and what it costs.

Five filters are judged on every document: too few words (A), too few different words (B), too many capitals
(C), markup symbols (D), and a text that a smaller doc_id has too (E). The last one needs equal texts together.
Two counters per text, chosen by its hash, are added up over the corpus first (a counting Bloom filter). A text with a
counter of one is certainly unique; only the others are shuffled, and compared in full for their smallest ids.

Which filters a document fails is a mask of five bits. Documents are counted by mask, and since counts add up,
all orders of the filters follow from these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmart.llm.words import segment_sum, split_words, text_buffer, text_slices
from trialmart.session import cut_lineage

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

# Counters lie in blocks of so many, which Spark's bitmap functions work on.
BLOCK = 32_768
COUNTERS_PER_TEXT = 8
# The marks of all blocks are broadcast, one bit a counter: 128 MB at most. Beyond 100 million texts more unique ones are compared too.
MAX_BLOCKS = 32_768


def _text_flags(docs: DataFrame) -> DataFrame:
    """(doc_id, part, hash, mask) per row, with the bits of the filters that need no other document."""
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, ends = text_buffer(batch.column("text"))
            words = split_words(data, ends)
            n, width = words.counts(), max(len(words.distinct), 1)
            different = np.bincount(np.unique(words.owners() * width + words.codes) // width, minlength=len(n))
            # Bytes that go on a code point aren't counted as one.
            points, capitals = segment_sum((data & 0xC0) != 0x80, ends), segment_sum((data >= 65) & (data <= 90), ends)
            failed = (n < MIN_WORDS, 100 * different < MIN_DISTINCT_PERCENT * n, 100 * capitals > MAX_CAPITALS_PERCENT * points, segment_sum(is_symbol[data], ends) > 0)
            mask = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
            yield pa.record_batch([batch.column(c) for c in ("doc_id", "part", "hash")] + [pa.array(mask, pa.int32())], ["doc_id", "part", "hash", "mask"])
    return _texts(docs, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")).mapInArrow(run, "doc_id long, part string, hash long, mask int")


def _texts(docs: DataFrame, *more: F.Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"), *more)


def _counters(blocks: int) -> list[F.Column]:
    """The block of a text's counters, and their two places in it."""
    places = [F.pmod(F.shiftright("hash", shift), F.lit(BLOCK)).cast("int") for shift in (0, 16)]
    return [F.pmod(F.shiftright("hash", 32), F.lit(blocks)).cast("int").alias("block"), F.array(*places).alias("places")]


def _shared_counters(hashes: DataFrame, blocks: int) -> DataFrame:
    """(block, bits): the counters that more than one text has added to, as a bitmap for each block."""
    added = hashes.select(*_counters(blocks)).select("block", F.explode(F.array_distinct("places")).alias("place"))
    often = added.groupBy("block", "place").count().where("count > 1")
    return often.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def _maybe_repeated(rows: DataFrame, shared: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``repeated``: false if a counter of the text is one. ``shared`` is broadcast, so rows stay where they are."""
    marked = lambda place: F.getbit(F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int"), F.pmod(place, F.lit(8))) == 1
    places = F.col("places")
    found = rows.select("*", *_counters(blocks)).join(F.broadcast(shared), "block", "left")
    return found.select(*rows.columns, F.coalesce(marked(places[0]) & marked(places[1]), F.lit(False)).alias("repeated"))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) per row of ``docs``: its language and the filters that it fails, one bit each.

    Null texts count as empty, a null language as an empty one. A row without a doc_id never counts as a repeat,
    and of repeated rows all count alike. Texts are judged whole, and other columns are ignored.
    """
    flags = cut_lineage(_text_flags(docs))
    blocks = min(MAX_BLOCKS, 1 << max(0, (flags.count() * COUNTERS_PER_TEXT // BLOCK).bit_length()))
    shared = cut_lineage(_shared_counters(flags, blocks))
    # Copies are combined before the shuffle, so that a text that fills the table costs one row a task.
    firsts = (_maybe_repeated(_texts(docs), shared, blocks).where("repeated").groupBy("text").agg(F.min("doc_id").alias("first_id"), F.max("hash").alias("first_hash"))
              .select("first_id", "first_hash"))
    known = _maybe_repeated(flags, shared, blocks)
    joined = known.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left")
    later = F.col("repeated") & F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return joined.select("doc_id", "part", (F.col("mask") + F.when(later, DUPLICATE).otherwise(0)).alias("mask"))


def steps() -> list[tuple[str, int, str, int, int]]:
    """(filter_order, step, filter, bit, earlier) for each step of every order; ``earlier`` has the bits of the steps before."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [("".join(order), step + 1, order[step], bit[order[step]], sum(bit[name] for name in order[:step]))
            for order in permutations(FILTERS) for step in range(len(FILTERS))]


def interaction_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (language), order of the filters and step in it, with counts of documents.

    ``kept`` are left after the step, ``removed`` go in it, ``redundant`` fail its filter but went before, and
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are removed ones that ``labels`` marks so; a document
    with several labels has a mark if any of them gives it. ``shapley`` adds up what the step's filter removes in
    all orders. An empty table gives no rows.
    """
    marks = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    counts = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    every_step = (docs.sparkSession.createDataFrame(steps(), "filter_order string, step int, filter string, bit int, earlier int")
                  .withColumn("mask", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)))))
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("mask").bitwiseAND(F.col("earlier")) > 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    report = (counts.join(F.broadcast(every_step), "mask").groupBy("part", "filter_order", "step", "filter")
              .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
                   total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost")))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
