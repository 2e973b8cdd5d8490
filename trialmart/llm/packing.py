"""Best-fit packing of tokenised documents into sequences by minimum bin slack.

A sequence is filled by the fullest combination of the piece lengths that are left, found by
subset sums over bitsets, starting from the longest piece. Only the number of pieces of each
length matters for that, a table of at most ``capacity`` rows. A combination is taken as often as
the counts allow, so the plan has a bounded size however many documents there are, and tasks look
up the places of their own pieces in it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmart.llm.bpe import WordTokenizer
from trialmart.llm.words import split_words, text_buffer, text_slices
from trialmart.session import cut_lineage

CAPACITY = 2048
END_ID = 0


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths of one sequence: the longest one left and those that fill the rest best.

    Bit i of a set is on if the lengths so far can sum to i. Longer lengths are tried first, and
    the search ends as soon as the sequence can be filled wholly.
    """
    longest = max(counts)
    room = capacity - longest
    limit, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            grown = sums | (sums << length & limit)
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room:
            break
    chosen, total = Counter([longest]), sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for pieces by length and number: rows of (length, first, each, sequence, offset).

    Pieces of a length are numbered from 0. From number ``first`` on, ``each`` pieces go into every
    sequence, from ``sequence`` on, one after the other from ``offset``. Sorted by length and first.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        chosen = fullest(left, capacity)
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for n, k in chosen.items():
            rows.append((n, used[n], k, sequence, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, nth): every document's ids and end id in pieces.

    ``nth`` numbers the pieces of a length within the task ``part``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in text_slices(batches):
            ids, ends = token_ids(batch.column("text"), tokenizer)
            sizes = np.diff(ends)
            per_doc = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), per_doc)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            raw, at = memoryview(ids.view(np.uint8)), 4 * (ends[owner] + start)
            check = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            order = np.argsort(length, kind="stable")
            sizes_now, first, count = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first, count) + seen[length[order]]
            seen[sizes_now] += count
            yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                                   pa.array(check, pa.int64()), pa.array(np.full(len(nth), part, np.int32)), pa.array(nth)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"))


def token_ids(texts: pa.Array, tokenizer: WordTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts as little-endian 32-bit numbers, each text's ending with ``END_ID``, and their offsets."""
    words = split_words(*text_buffer(texts))
    known, at = tokenizer.encode_words(words.distinct)
    size = np.diff(at)[words.codes]
    place = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(at[:-1][words.codes] - place[:-1], size) + np.arange(place[-1])
    ends = place[words.offsets] + np.arange(len(words.offsets))
    ids = np.full(ends[-1], END_ID, "<u4")
    inside = np.ones(ends[-1], bool)
    inside[ends[1:] - 1] = False
    ids[inside] = known[source]
    return ids, ends


def pack(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece of every row of ``docs``.

    Null and empty texts are documents of the end id alone. Repeated rows are packed as often as
    they occur. Other columns are ignored; an empty table has no sequences.
    """
    cut = cut_lineage(pieces(docs, tokenizer, capacity))
    per_part = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_part = cut_lineage(per_part.select("length", "part", "n", before.alias("before")))
    places = plan({row.length: row.n for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers within a length stay far below 2**50, so that one key sorts by both.
        keys = places[:, 0] * (1 << 50) + places[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, each, sequence, offset = places[np.searchsorted(keys, length * (1 << 50) + number, side="right") - 1].T
            turn, slot = np.divmod(number - first, each)
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + slot * length)], [*batch.schema.names[:5], "sequence_id", "offset"])
    numbered = cut.join(per_part, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    return (numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
