"""Language identification by known words first, shorter and shorter character n-grams after.

A word seen in training scores by its log frequency in each language. An unseen one backs off to
its character n-grams: the longest length of which any n-gram is known decides. Words are scored
once per batch, and a text is the sum of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmart.llm.sampling import held_out
from trialmart.llm.words import segment_sum, split_words, text_buffer, text_slices

UNKNOWN = "und"

# Documents of each language that word frequencies are learned from, and words kept of each, at most.
TRAINING_DOCS = 2_500
TRAINING_WORDS = 50_000
# Documents are drawn by a hash of their id in so many steps.
_STEPS = 1 << 20

LONGEST_GRAM = 4
_BUCKETS = 1 << 16
_SMOOTHING = 0.5


def normalised(words: pa.Array) -> pa.Array:
    """Words in lower case without digits and punctuation at either end; empty if they have no letter."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\pL]+|[^\pL]+$", "")


def grams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all character n-grams of the words between boundary marks, and each n-gram's word."""
    marked = pc.binary_join_element_wise(*(pa.scalar(t, pa.large_string()) if t is not None else words.cast(pa.large_string()) for t in ("^", None, "$", "")))
    chars = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = pc.utf8_length(marked).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(size)), size)
    if len(chars) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(len(chars) - n + 1, np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + chars[i:len(chars) - n + 1 + i]
    hashes ^= hashes >> np.uint64(32)
    whole = owner[:len(hashes)] == owner[n - 1:]
    return (hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)[whole], owner[:len(hashes)][whole]


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of n-gram buckets for each length."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    gram_scores: dict[int, np.ndarray]
    gram_known: dict[int, np.ndarray]

    def score_words(self, words: pa.Array) -> np.ndarray:
        """One row of log frequencies per word; words without a letter count for nothing."""
        words = normalised(words)
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        out = np.zeros((len(words), len(self.languages)))
        out[place >= 0] = self.word_scores[place[place >= 0]]
        rest = np.flatnonzero((place < 0) & (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0))
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(rest):
                break
            bucket, owner = grams(words.take(pa.array(rest)), n)
            known = self.gram_known[n][bucket]
            bucket, owner = bucket[known], owner[known]
            count = np.bincount(owner, minlength=len(rest))
            for k in range(len(self.languages)):
                total = np.bincount(owner, self.gram_scores[n][bucket, k], len(rest))
                out[rest[count > 0], k] = total[count > 0] / count[count > 0]
            rest = rest[count == 0]
        return out

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Language and its probability for each text; ``und`` and 0 for texts without a letter."""
        words = split_words(*text_buffer(texts))
        letters = pc.greater(pc.binary_length(normalised(words.distinct)), 0).to_numpy(zero_copy_only=False)
        has_letter = segment_sum(letters[words.codes], words.offsets) > 0
        if not self.languages:
            return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))
        total = segment_sum(self.score_words(words.distinct)[words.codes], words.offsets)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array(self.languages).take(pa.array(best))
        return pc.if_else(pa.array(has_letter), names, UNKNOWN), np.where(has_letter, share, 0.0)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + _SMOOTHING) / (counts.sum(axis=0) + _SMOOTHING * max(len(counts), 1)))


def fit_languages(docs: DataFrame, limit: int = TRAINING_DOCS, max_words: int = TRAINING_WORDS) -> LanguageModel:
    """Learn from the ``lang`` of at most about ``limit`` documents of each language, outside the held-out third.

    Spark counts the words; the ``max_words`` most frequent ones of each language reach its driver. Both bounds go by
    language, so that a rare one is learned from all its documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, names = split_words(*text_buffer(batch.column("text"))), batch.column("lang").dictionary_encode()
            forms = normalised(words.distinct).dictionary_encode()
            width = max(len(forms.dictionary), 1)
            pairs, n = np.unique(names.indices.to_numpy()[words.owners()].astype(np.int64) * width + forms.indices.to_numpy()[words.codes], return_counts=True)
            yield pa.record_batch([names.dictionary.take(pa.array(pairs // width)), forms.dictionary.take(pa.array(pairs % width)).cast(pa.string()), pa.array(n)], ["lang", "word", "n"])
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select(F.col("doc_id").alias("id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    # One row for each language.
    share = F.broadcast(known.groupBy("lang").agg((F.lit(limit) / F.count(F.lit(1))).alias("share")))
    drawn = known.join(share, "lang").where(F.pmod(F.xxhash64(F.lit("sample"), F.col("id")), F.lit(_STEPS)) < F.col("share") * _STEPS)
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = (drawn.select("lang", "text").mapInArrow(run, "lang string, word string, n long").where("word <> ''")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= max_words).drop("place").toPandas())
    languages = sorted(rows["lang"].unique())
    words = pa.array(sorted(rows["word"].unique()), pa.large_string())
    row = pc.index_in(pa.array(rows["word"], pa.large_string()), value_set=words).to_numpy(zero_copy_only=False)
    column = np.searchsorted(languages, rows["lang"]) if languages else np.zeros(0, np.int64)
    counts = np.zeros((len(words), len(languages)))
    counts[row, column] = rows["n"]
    scores, seen = {}, {}
    for n in range(1, LONGEST_GRAM + 1):
        bucket, owner = grams(words, n)
        table = np.stack([np.bincount(bucket, counts[owner, k], _BUCKETS) for k in range(len(languages))], axis=1) if languages else np.zeros((_BUCKETS, 0))
        scores[n], seen[n] = _log_shares(table).astype(np.float32), table.sum(axis=1) > 0
    return LanguageModel(languages, words, _log_shares(counts), scores, seen)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row of ``docs``, from the whole text alone.

    Null texts and texts without a letter are ``und``. Repeated rows stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, share = model.predict(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), names, pa.array(share)], ["doc_id", "lang_pred", "score"])
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
