"""Toxicity by subword-bag embeddings averaged into a linear softmax.

Every word is a bag of hashed character n-grams, each with an embedding. A passage is the
average of its n-grams' embeddings, and a linear softmax over it tells toxic from clean; both
are trained jointly in numpy. Misspelt and inflected words share n-grams with known ones. One
insult among thousands of words must count, so texts are scored in short passages that cover
them wholly, and the most toxic passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.sampling import held_out, labelled_texts, within_chars
from trialmart.llm.words import Words, segment_sum, split_words, text_buffer, text_slices

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCS = 4_000
# Characters of their texts that reach the driver, at most.
TRAINING_CHARS = 50_000_000

THRESHOLD = 0.7
PASSAGE_WORDS = 4
GRAM_BYTES = (3, 4, 5, 6)
BUCKETS = 1 << 18

# Letters keep their place in the hash; A-Z count as a-z, and other ASCII is left out of words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def subwords(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in a row, and the offsets between the words.

    A word is taken between two boundary marks without digits and punctuation, so that
    "Scum!" and "scum" are alike. It also has the bucket of its whole form.
    """
    data, ends = text_buffer(distinct)
    data = _FOLD[data]
    keep = _LETTER[data]
    size = segment_sum(keep, ends)
    padded = np.full(int(size.sum()) + 2 * len(size), 1, np.uint64)
    starts = np.concatenate([[0], np.cumsum(size + 2)])
    letters = np.ones(len(padded), bool)
    letters[starts[:-1]] = letters[starts[1:] - 1] = False
    padded[letters] = data[keep]
    owner = np.repeat(np.arange(len(size)), size + 2)
    left = starts[1:][owner] - np.arange(len(padded))
    grams, owners = [], []
    rolling = np.zeros(len(padded), np.uint64)
    for n in range(1, max(GRAM_BYTES) + 1):
        rolling[:len(padded) - n + 1] = rolling[:len(padded) - n + 1] * np.uint64(0x100000001B3) + padded[n - 1:]
        if n in GRAM_BYTES:
            whole = left >= n
            grams.append(_bucket(rolling[whole] + np.uint64(n)))
            owners.append(owner[whole].astype(np.int32))
    powers = np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(padded), dtype=np.uint64) - starts[:-1][owner].astype(np.uint64) + np.uint64(1))
    form = np.add.reduceat(padded * (powers | np.uint64(1)), starts[:-1]) if len(size) else np.zeros(0, np.uint64)
    grams.append(_bucket(form))
    owners.append(np.arange(len(size), dtype=np.int32))
    del padded, rolling, left, letters, owner, powers
    owners, grams = np.concatenate(owners), np.concatenate(grams)
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(size)))])
    return grams[np.argsort(owners, kind="stable")], ends


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of passages within the words, and the offsets of each text's passages."""
    per_text = -(-words.counts() // PASSAGE_WORDS)
    at = np.concatenate([[0], np.cumsum(per_text)])
    starts = np.repeat(words.offsets[:-1], per_text) + PASSAGE_WORDS * (np.arange(at[-1]) - np.repeat(at[:-1], per_text))
    return np.append(starts, words.offsets[-1]), at


@dataclass
class SubwordModel:
    """``weight``: what an n-gram's embedding adds to the log odds of "toxic" before averaging."""

    weight: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of "toxic" for each text: that of its most toxic passage."""
        words = split_words(*text_buffer(texts))
        grams, ends = subwords(words.distinct)
        total = segment_sum(self.weight[grams], ends)[words.codes]
        cuts, at = passages(words)
        odds = segment_sum(total, cuts) / np.maximum(segment_sum(np.diff(ends)[words.codes], cuts), 1)
        best = np.zeros(len(texts))
        full = at[1:] > at[:-1]
        if full.any():
            best[full] = np.maximum.reduceat(odds, at[:-1][full])
        return 1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30)))


def fit_subwords(texts: pa.Array, y: np.ndarray, dims: int = 4, rounds: int = 40, rate: float = 0.5, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together by full-batch Adagrad on the labelled texts' passages.

    At first every passage of a toxic text counts as toxic; what toxic texts alone have in
    common stands out. Then each text is stood for by its most toxic passage, as in scoring;
    the other passages of clean texts still count as clean, those of toxic texts are left out.
    """
    if len(np.unique(y)) < 2:
        return SubwordModel(np.zeros(BUCKETS), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))) if len(y) else 0.0)
    words = split_words(*text_buffer(texts))
    grams, ends = subwords(words.distinct)
    cuts, at = passages(words)
    sizes = np.maximum(segment_sum(np.diff(ends)[words.codes], cuts), 1).astype(float)
    owner = np.repeat(np.arange(len(y)), np.diff(at))
    target = y[owner]
    passage_of = np.repeat(np.arange(len(sizes)), np.diff(cuts))
    # Buckets in use are numbered anew; sorting all n-grams for that would take several times their memory.
    known, number = np.flatnonzero(np.bincount(grams, minlength=BUCKETS)), np.zeros(BUCKETS, np.int32)
    number[known] = np.arange(len(known))
    grams = number[grams]
    rng = np.random.default_rng(seed)
    embedding, out, bias = rng.normal(0, 0.1, (dims, len(known))), rng.normal(0, 1, (dims, 2)), np.zeros(2)
    seen_e, seen_o, seen_b = (np.full(part.shape, 1e-8) for part in (embedding, out, bias))
    for turn in range(rounds):
        mean = np.stack([segment_sum(segment_sum(row[grams], ends)[words.codes], cuts) / sizes for row in embedding])
        logits = mean.T @ out + bias
        p = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
        counted = np.ones(len(p), bool)
        if turn >= rounds // 4:
            best = np.zeros(len(y))
            np.maximum.at(best, owner, p)
            counted = p == best[owner]
        toxic, clean = counted & (target == 1), counted & (target == 0)
        error = toxic * (p - 1) / toxic.sum() + clean * p / clean.sum() + (target == 0) * p / (target == 0).sum()
        slope = np.stack([-error, error], axis=1)
        back = (out @ slope.T) / sizes
        for part, grad, seen in ((out, mean @ slope, seen_o), (bias, slope.sum(axis=0), seen_b)):
            seen += grad**2
            part -= rate * grad / np.sqrt(seen)
        for row, grad, seen in zip(embedding, back, seen_e):
            word = np.bincount(words.codes, grad[passage_of], len(words.distinct))
            grad = np.bincount(grams, np.repeat(word, np.diff(ends)), len(known))
            seen += grad**2
            row -= rate * grad / np.sqrt(seen)
    weight = np.zeros(BUCKETS)
    weight[known] = (out[:, 1] - out[:, 0]) @ embedding
    return SubwordModel(weight, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS, chars: int = TRAINING_CHARS) -> SubwordModel:
    """Learn ``labels.toxic`` from at most about ``limit`` labelled documents outside the held-out third.

    Where these have more than ``chars`` characters in all, the longest are not learned from.
    """
    rows = within_chars(labelled_texts(docs, labels, "toxic", limit), chars).toArrow().sort_by("doc_id")
    return fit_subwords(pc.fill_null(rows["text"], "").combine_chunks(), rows["y"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; score is the probability of "toxic".

    Repeated rows stay repeated; null texts and texts without a word get the model's base rate.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.predict(batch.column("text")))], ["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
