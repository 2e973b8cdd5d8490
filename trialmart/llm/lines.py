"""Quality rules with cross-document line frequency.

Lines that many documents of one host share are boilerplate. Each document's normalised lines are
hashed, Spark counts the distinct documents per host and line, and lines above the limit are taken
out of every document but the first that has them. Documents that then have too little left are
rejected, and so are those that fail the rules on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.words import IS_SPACE, segment_sum, split_lines, split_words, text_buffer, text_slices
from trialmart.session import cut_lineage

# Documents of a host that may share a line.
MAX_DOCS_PER_LINE = 20

MIN_WORDS = 50
# Share of its words that a document must keep after frequent lines are gone.
MIN_LEFT = 0.3
# Percentage of words that may lie in repeated three-word windows.
MAX_REPEATED = 50

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _repeated_words(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each word lies in a three-word window that its text has more than once."""
    out = np.zeros(len(codes), bool)
    if len(codes) < 3:
        return out
    a, b, c = (codes[i:len(codes) - 2 + i].astype(np.uint64) + np.uint64(1) for i in range(3))
    window = (a * _MIX[0]) ^ ((b * _MIX[1]) << np.uint64(7) | (b * _MIX[1]) >> np.uint64(57))
    window = ((window ^ (window >> np.uint64(31))) * _MIX[2] + c) * _MIX[3]
    window = (window ^ (window >> np.uint64(29))) * _MIX[0] + owners[:-2].astype(np.uint64) * _MIX[1]
    window ^= window >> np.uint64(32)
    inside = np.flatnonzero(owners[:-2] == owners[2:])
    order = inside[np.argsort(window[inside])]
    same = window[order][1:] == window[order][:-1]
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        out[twice + i] = True
    return out


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Counts per text, and per text its distinct normalised lines with their words."""
    data, offsets = text_buffer(texts)
    words = split_words(data, offsets)
    lines, at = split_lines(data, offsets)
    in_line = split_words(*text_buffer(lines)).counts()
    line_codes = lines.dictionary_encode()
    codes, owner = line_codes.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(at))
    filled = in_line > 0
    _, first = np.unique(owner[filled] * max(len(line_codes.dictionary), 1) + codes[filled], return_index=True)
    distinct = np.bincount(owner[filled][first], minlength=len(texts))
    counts = {
        "n_words": words.counts(),
        "word_chars": segment_sum(((data & 0xC0) != 0x80) & ~IS_SPACE[data], offsets),
        "n_symbols": segment_sum(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(owner[filled], minlength=len(texts)) - distinct,
        "n_repeat_words": segment_sum(_repeated_words(words.codes, words.owners()), words.offsets),
    }
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(line.lower().split())) for line in line_codes.dictionary.to_pylist()), np.uint64, len(line_codes.dictionary))
    kept = np.flatnonzero(filled)
    entries = pa.StructArray.from_arrays([pa.array(hashes[codes[kept]].view(np.int64)), pa.array(in_line[kept])], ["line", "words"])
    return counts, pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, at), pa.int32()), entries)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, host: str = "source", max_docs: int = MAX_DOCS_PER_LINE) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, the words in frequent lines, base_failed and kept.

    Null texts have no words and fail. Documents without a host count as one host. Repeated rows are
    one document for the line counts and get the same verdict. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, lines = measure(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("host"), *(pa.array(counts[c]) for c in COUNTS), lines], ["doc_id", "host", *COUNTS, "lines"])
    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS) + ", lines array<struct<line:long,words:long>>"
    measured = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").cast("string"))
                .mapInArrow(run, schema))
    measured = cut_lineage(measured.withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "doc_id", "host", F.explode("lines").alias("l")).select("row", "doc_id", "host", "l.*")
    frequent = (lines.select("host", "line", "doc_id").distinct().groupBy("host", "line")
                .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc")).where(F.col("n_docs") > max_docs))
    removed = (lines.join(frequent, ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
               .groupBy("row").agg(F.sum("words").alias("n_frequent")))
    left = F.col("n_words") - F.col("n_frequent")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.drop("lines", "host").join(removed, "row", "left").withColumn("n_frequent", F.coalesce("n_frequent", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= MIN_LEFT * F.col("n_words"))).drop("row"))
