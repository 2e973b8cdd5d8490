"""Periodic runs: stretches of a text whose words repeat with a period at least four times over.

Seeds are k-grams of words that come again in the same text. A run of period p is at least 4p words long,
so it overlaps its own shift by p in 3p words, and for k of at least p a k-gram of that overlap comes again
exactly p words on, never sooner. Periods are therefore searched in classes from k/2 to k, each with its own k,
and only neighbouring occurrences are paired: a word that fills a text gives as many pairs as places, not their
square. The pairs of one lag are taken in order with the furthest word that they cover so far: a pair inside a run
only moves that word on, and is not extended anew.

K-grams are numbered by doubling: two k-grams side by side make one of twice the length. Those that occur once
are left out at every step, and with them most of an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.words import Words, split_words, text_buffer, text_slices

# A run has at least so many words, and so many times its period.
MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _recurring(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places (in order) whose key occurs again, their keys numbered anew, and the (place, next place) pairs of equal keys."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    same = keys[1:] == keys[:-1]
    often = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.zeros(0, bool)
    number = np.cumsum(np.insert(~same, 0, True)) if len(keys) else np.zeros(0, np.int64)
    kept, number = at[often], number[often]
    back = np.argsort(kept)
    return kept[back], number[back], at[:-1][same], at[1:][same]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and then period; starts count through the words of all texts."""
    total, k = len(words.codes), 1
    gram = np.full(total, -1)
    at, number, left, right = _recurring(words.owners() * max(len(words.distinct), 1) + words.codes, np.arange(total))
    found = []
    while len(at):
        lag = right - left
        seeds = (lag > k // 2) & (lag <= k)
        found.append(_extended(left[seeds], lag[seeds], k))
        gram[:] = -1
        gram[at] = number
        # Side by side in one text, as k-grams are numbered per text.
        pair = at[at + k < total]
        pair = pair[gram[pair + k] >= 0]
        at, number, left, right = _recurring(gram[pair] * (total + 1) + gram[pair + k], pair)
        k *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    order = np.lexsort((period[long], start[long]))
    return start[long][order], length[long][order], period[long][order]


def _extended(place: np.ndarray, lag: np.ndarray, k: int) -> np.ndarray:
    """(start, length, period) of the stretches that seeds of k words lie in, one for each stretch.

    A seed covers its k words and their next occurrence. Inside a run every place is a seed of the same lag, so
    the furthest covered word moves on by one with each, and a run ends where it doesn't.
    """
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    covered = place + lag + k
    fresh = np.ones(len(place), bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (covered[1:] != covered[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(place))[:len(first)] - 1
    return np.stack([place[first], covered[last] - place[first], lag[first]])


def collapse(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) per row of ``docs``: its runs, and its text with each of them cut to one period.

    Words are counted from 0, and runs go by start, then period. The text has single spaces between its words.
    Null texts and those without a word have no runs and an empty text; rows that repeat get the same result,
    and an empty table gives an empty one. Long texts are searched whole. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(*text_buffer(batch.column("text")))
            start, length, period = find_runs(words)
            # How many runs drop each word: one more from a run's second period on, one less after its end.
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.cast(pa.string()).take(pa.array(words.codes[kept]))), " ")
            at = np.searchsorted(start, words.offsets)
            start = start - np.repeat(words.offsets[:-1], np.diff(at))
            runs = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(_RUNS_TYPE.value_type)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts(), pa.int64()), runs, text], ["doc_id", "n_words", "runs", "text"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, text string")


def summary(collapsed: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) from the columns of ``collapse``.

    The run described is the longest, of several the one that starts first, then that of the smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapsed.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"), "best.length", (-F.col("best.short")).alias("period"),
                    F.expr("1000 * best.length div -best.short").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
