"""Substring deduplication by sliding runs of consecutive sentences.

From every sentence on, the shortest run of at least two sentences with enough words is hashed.
Runs found more than once in the corpus keep their first place, by doc_id and position; sentences
that another place's runs cover are removed, however few they are: a passage may begin and end inside
a sentence, so the whole sentences say little about its length. Runs start at every sentence, so a
passage is found wherever it lies in its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.words import split_words, text_buffer, text_slices
from trialmart.session import cut_lineage

# Shorter runs may repeat by chance.
RUN_WORDS = 8
RUN_SENTENCES = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _sentences(data: np.ndarray, offsets: np.ndarray):
    """Words, the word at which each sentence starts (with the end), and each text's first sentence.

    A sentence ends with a word that ends in a full stop, question or exclamation mark, with a
    newline, or with its text.
    """
    words = split_words(data, offsets)
    letters, ends = text_buffer(words.distinct)
    closes = np.isin(letters[ends[1:] - 1], list(b".!?"))[words.codes] if len(letters) else np.zeros(0, bool)
    begins = np.zeros(len(words.codes) + 1, bool)
    begins[1:] = closes
    begins[words.offsets] = True
    begins[np.searchsorted(words.starts, np.flatnonzero(data == 0x0A))] = True
    begins[-1] = True
    bounds = np.flatnonzero(begins)
    return words, bounds, np.searchsorted(bounds, words.offsets)


def run_hashes(texts: pa.Array) -> pa.Array:
    """For each text one value per sentence: the hash of the run that starts there, null if the text ends before."""
    words, bounds, first = _sentences(*text_buffer(texts))
    word_hash = np.fromiter(map(xxhash.xxh64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words.codes), _STEP)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words.codes), _STEP_BACK)]), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(word_hash[words.codes] * powers[:-1], dtype=np.uint64)])
    sentence = np.arange(len(bounds) - 1)
    end = np.maximum(np.searchsorted(bounds, bounds[:-1] + RUN_WORDS), sentence + RUN_SENTENCES)
    text_end = np.repeat(first[1:], np.diff(first))
    short = end > text_end
    stop = bounds[np.minimum(end, len(bounds) - 1)]
    mixed = (total[stop] - total[bounds[:-1]]) * back[bounds[:-1]] + (stop - bounds[:-1]).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _STEP
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array((mixed ^ (mixed >> np.uint64(29))).view(np.int64), mask=short))


def _covered(starts: list[int], bounds: np.ndarray) -> np.ndarray:
    """Sentences of one text that the runs starting at ``starts`` cover."""
    covered = np.zeros(len(bounds) - 1, bool)
    for start in starts:
        covered[start:max(int(np.searchsorted(bounds, bounds[start] + RUN_WORDS)), start + RUN_SENTENCES)] = True
    return covered


def without_runs(text: str, starts: list[int]) -> str:
    """The text without the sentences that the runs from the given sentences on cover."""
    data, offsets = text_buffer(pa.array([text]))
    words, bounds, _ = _sentences(data, offsets)
    covered = _covered(starts, bounds)
    at = np.append(words.starts, len(data))[bounds]
    raw = data.tobytes()
    kept = b"".join([raw[:at[0]], *(raw[a:b] for a, b, gone in zip(at[:-1], at[1:], covered) if not gone)])
    return kept.decode().rstrip() if covered.any() else text


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, starts): for documents with repeated runs, the sentences where the non-first ones start.

    ``copy`` is the hash of the text. Repeated rows agree in both and count as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy"), run_hashes(batch.column("text"))], ["doc_id", "copy", "runs"])
    hashed = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), "text")
                         .mapInArrow(run, "doc_id long, copy long, runs array<long>"))
    runs = hashed.select("doc_id", "copy", F.posexplode("runs").alias("start", "run")).where("run IS NOT NULL")
    place = F.struct("doc_id", "copy", "start")
    # Written first: joined in the stage that groups them, a run of very many documents could not be split.
    firsts = cut_lineage(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                         .where("NOT first <=> last").select("run", "first"))
    return (runs.join(firsts, "run").where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("start")).alias("starts")))


def without_repeats(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The rows and columns of ``docs``, with repeated passages taken out of ``text``.

    A text loses every sentence that a non-first repeated run covers and is otherwise unchanged.
    Rows whose text that leaves empty are dropped unless ``keep_empty``; texts that were null or
    empty before stay. Rows that repeat exactly get the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, starts = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1)
            texts, mask = batch.column(place), pc.fill_null(pc.greater(pc.list_value_length(starts), 0), False)
            clean = pa.array([without_runs(*pair) for pair in zip(texts.filter(mask).to_pylist(), starts.filter(mask).to_pylist())], texts.type)
            columns = batch.columns[:-1]
            columns[place] = pc.replace_with_mask(texts, mask, clean)
            out = pa.record_batch(columns, batch.schema.names[:-1])
            yield out if keep_empty else out.filter(pc.or_(pc.invert(mask), pc.fill_null(pc.greater(pc.binary_length(columns[place]), 0), True)))
    found = repeated_runs(docs).select(F.col("doc_id").alias("_in_doc"), F.col("copy").alias("_in_copy"), "starts")
    joined = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_in_doc"]) & (F.xxhash64(docs["text"]) == found["_in_copy"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], found["starts"].alias("_starts")).mapInArrow(run, docs.schema)
