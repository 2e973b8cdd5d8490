"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits; documents link when at most three bits differ. Cut in two
halves, one half of such a pair differs in at most one bit. So each half is indexed once
for every bit with that bit blanked: a linked pair shares at least one of these signatures,
an equality join finds it, and the full distance verifies it.

Only distinct fingerprints are indexed, so copies of a text cost one row. A signature that
many fingerprints share is split by applying the same cut to the bits it leaves open, level by
level, until each group is small. Signatures are counted first, so that no task ever holds a large
group. This finds every link and never compares all pairs of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.words import segment_sum, split_words, text_buffer, text_slices
from trialmart.operators.graph import connected_components
from trialmart.session import cut_lineage

BITS = 64
HASH_SEED = 42

# Fingerprints sharing a signature that are compared with each other directly.
GROUP_ROWS = 200
# Signatures of larger groups that are broadcast, at most; more are joined by a shuffle.
BROADCAST_SIGNATURES = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included, as unsigned 64-bit numbers.

    A bit is set if more than half of the shingles' hashes have it. A text with fewer words
    than a shingle counts as one shingle; null and texts without a word give zero.
    """
    data, offsets = text_buffer(texts)
    words = split_words(_LOWER[data], offsets)
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(words.distinct.take(pa.array(words.codes)), empty, space)
    joined, ends = text_buffer(spaced)
    joined = joined.tobytes()
    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.offsets[:-1] - at[:-1], shingles) + np.arange(at[-1])
    last = np.minimum(first + shingle_words, np.repeat(words.offsets[1:], shingles))
    pieces = map(joined.__getitem__, map(slice, ends[first].tolist(), (ends[last] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, at[-1])
    votes = np.empty((len(counts), BITS), np.int64)
    for byte in range(BITS // 8):
        column = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, byte])
        votes[:, 8 * byte:8 * byte + 8] = _bit_votes(column, at)
    majority = votes * 2 > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def _bit_votes(column: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, how many of the byte values have each of the eight bits."""
    return np.stack([segment_sum((column >> bit) & 1, at) for bit in range(8)], axis=1)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; ``fp`` holds the unsigned fingerprint in a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(fingerprints(batch.column("text"), shingle_words).view(np.int64))], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _variants(rows: DataFrame, level: int) -> DataFrame:
    """One row per blanked bit of either half of the bits that the signature leaves open.

    ``rows``: (fp, start, sig, differ), where the open bits begin at ``start``. A signature takes in
    one half with a bit blanked and leaves the other half open. A pair that agrees on the half
    would meet under each of its bits; it counts under the first only. ``differ`` has the other
    blanked bits, in which a pair must differ.
    """
    width = BITS >> (level + 1)
    mask = (1 << width) - 1
    return (rows.withColumn("upper", F.explode(F.array(F.lit(0), F.lit(width))))
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
            .withColumn("part", F.expr(f"shiftrightunsigned(fp, start + upper) & {mask}L & ~shiftleft(1L, bit)"))
            .select("fp", (F.col("start") + width - F.col("upper")).alias("start"), F.xxhash64("sig", "upper", "bit", "part").alias("sig"),
                    F.expr("differ | if(bit = 0, 0L, shiftleft(1L, start + upper + bit))").alias("differ")))


def _compare(max_bits: int):
    """Link fingerprints of equal signature, by which the rows are sorted; each group is small."""
    def links_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        fp, sig, differ = (table[c].to_numpy() for c in ("fp", "sig", "differ"))
        left, step = np.arange(len(sig)), 1
        while len(left := left[left + step < len(sig)]):
            left = left[sig[left] == sig[left + step]]
            bits = fp[left] ^ fp[left + step]
            near = (np.bitwise_count(bits.view(np.uint64)) <= max_bits) & (differ[left] & ~bits == 0)
            if near.any():
                yield pa.record_batch([pa.array(fp[left[near]]), pa.array(fp[left[near] + step])], ["fp", "other"])
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            sig = table["sig"].to_numpy()
            whole = int(np.searchsorted(sig, sig[-1])) if len(sig) else 0  # the last group may go on in the next batch
            if whole:
                yield from links_of(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield from links_of(rest)
    return run


def near_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """All links (fp, other) between distinct fingerprints at most ``max_bits`` (0 to 3) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one blanked bit find pairs of up to three differing bits")
    none = F.lit(0).cast("long")
    rows = cut_lineage(fps.select("fp").distinct()).select("fp", F.lit(0).alias("start"), none.alias("sig"), none.alias("differ"))
    links = []
    for level in range(4):
        indexed = compared = _variants(rows, level)
        n_large = 0
        if level < 3:  # four bits are left open at the last level, so that a group is small by itself
            large = cut_lineage(indexed.groupBy("sig").count().where(F.col("count") > GROUP_ROWS).select("sig"))
            n_large = large.count()
        if n_large:
            large = F.broadcast(large) if n_large <= BROADCAST_SIGNATURES else large
            compared = indexed.join(large, "sig", "left_anti")
            rows = cut_lineage(indexed.join(large, "sig", "left_semi").select("fp", "start", "sig", "differ"))
        links.append(cut_lineage(compared.select("fp", "sig", "differ").repartition("sig").sortWithinPartitions("sig")
                                 .mapInArrow(_compare(max_bits), "fp long, other long")))
        if not n_large:
            break
    return reduce(DataFrame.unionAll, links).select(F.least("fp", "other").alias("fp"), F.greatest("fp", "other").alias("other")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: (doc_id, fp, component_id).

    ``component_id`` is the smallest doc_id that is reachable over links, the document's own
    included. Documents with equal fingerprints always link, those without a word (fingerprint
    zero) too. Repeated rows stay repeated; rows without a doc_id take part and can't name a
    group. Other columns are ignored. An empty table gives an empty result.
    """
    printed = cut_lineage(with_fingerprint(docs, shingle_words))
    classes = printed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = near_links(classes, max_bits)
    groups = connected_components(links, "fp", "other").select(F.col("node").alias("fp"), "component")
    named = (classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fp", "component_id")
    return printed.join(ids, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents of ``docs`` without near copies: of each group, the one with the smallest doc_id.

    Repeats of that row are dropped too. Documents without a doc_id are kept as they are.
    """
    named = docs.where("doc_id IS NOT NULL")
    groups = cut_lineage(near_duplicates(named, shingle_words, max_bits))
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = named.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():  # only these rows are gathered by id
        once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
    return kept.unionByName(docs.where("doc_id IS NULL"))
