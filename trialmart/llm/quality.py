"""Document quality by histogram gradient-boosted trees over document statistics.

Statistics of every text are computed in bulk from its bytes and words. A boosted ensemble of
complete trees is fitted in numpy on a bounded sample of labelled documents; it is stored as
flat arrays, so that scoring walks all documents of a batch through a tree level at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.sampling import held_out, labelled_texts
from trialmart.llm.words import segment_sum, split_words, text_buffer, text_slices

# Labelled documents that the trees are fitted on, at most.
TRAINING_DOCS = 20_000

FEATURES = ["log_bytes", "log_words", "word_bytes", "upper", "lower", "digit", "stop", "comma", "symbol", "other_ascii",
            "newline", "non_ascii", "doubled_mark", "capitalised", "stop_words", "bare_marks", "distinct_words"]

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "stop": b".!?",
          "comma": b",;:'\"()-", "symbol": b"#*$%&|<>{}[]\\^~_=+@/", "newline": b"\n"}


def _kind_of_byte() -> tuple[list[str], np.ndarray]:
    names = [*_KINDS, "other_ascii", "non_ascii"]
    table = np.full(256, names.index("non_ascii"), np.uint8)
    table[:128] = names.index("other_ascii")
    for name, members in _KINDS.items():
        table[list(members)] = names.index(name)
    return names, table


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text; empty and null texts give zeros."""
    data, offsets = text_buffer(texts)
    words = split_words(data, offsets)
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(words.counts(), 1)
    names, table = _kind_of_byte()
    kind = table[data]
    share = {name: segment_sum(kind == i, offsets) / n_bytes for i, name in enumerate(names)}
    mark = (kind >= names.index("stop")) & (kind <= names.index("symbol"))
    doubled = np.zeros(len(data), bool)
    doubled[1:] = mark[1:] & (data[1:] == data[:-1])
    letters, ends = text_buffer(words.distinct)
    kinds = table[letters]
    first, last = (kinds[ends[:-1]], kinds[ends[1:] - 1]) if len(letters) else (np.zeros(0), np.zeros(0))
    has_mark = (first >= names.index("stop")) & (first <= names.index("symbol"))
    per_word = lambda values: segment_sum(values[words.codes], words.offsets) / n_words
    pairs = np.sort(words.owners() * max(len(words.distinct), 1) + words.codes)
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    columns = share | {
        "log_bytes": np.log1p(np.diff(offsets)), "log_words": np.log1p(words.counts()), "word_bytes": per_word(np.diff(ends)),
        "doubled_mark": segment_sum(doubled, offsets) / n_bytes, "capitalised": per_word(first == names.index("upper")),
        "stop_words": per_word(last == names.index("stop")), "bare_marks": per_word(has_mark),
        "distinct_words": segment_sum(new, words.offsets) / n_words}
    return np.stack([columns[name] for name in FEATURES], axis=1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: row t holds the inner nodes and the leaves of tree t, level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> BoostedTrees:
    """Gradient boosting for log loss; every split is chosen from histograms of binned statistics.

    Without rows or with a single label the result is a constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    prior = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32), np.zeros((0, leaves)), float(np.log(prior / (1 - prior))))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    width = x.shape[1]
    cell = binned + np.arange(width) * bins
    score, grown = np.full(len(y), model.bias), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, bins), np.zeros(len(y), np.int64)
        for level in range(depth):
            base, count = 2**level - 1, 2**level
            key = ((node - base)[:, None] * width * bins + cell).ravel()
            g, h = (np.bincount(key, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (slope, curve))
            left, right = g**2 / (h + ridge), (g[..., -1:] - g)**2 / (h[..., -1:] - h + ridge)
            best = (left + right).reshape(count, -1).argmax(axis=1)
            feature[base:base + count], cut[base:base + count] = best // bins, best % bins
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        node -= inner
        leaf = rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + ridge)
        score += leaf[node]
        padded = np.concatenate([edges, np.full((width, 2), np.inf, np.float32)], axis=1)
        grown.append((feature, padded[feature, np.minimum(cut, bins)], leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*grown)), model.bias)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> BoostedTrees:
    """Learn ``labels.quality`` from the texts of at most about ``limit`` labelled documents.

    Only their statistics reach Spark's driver. The held-out third of documents takes no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = statistics(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("y"), pa.array(list(x), pa.list_(pa.float32()))], ["doc_id", "y", "x"])
    rows = (labelled_texts(docs, labels, "quality", limit)
            .mapInArrow(run, "doc_id long, y int, x array<float>").toPandas().sort_values("doc_id"))
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit_trees(x, rows["y"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; score is the probability of good quality.

    Repeated rows stay repeated, and null texts score like empty ones. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.predict(statistics(batch.column("text"))))], ["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.predict(statistics(batch.column("text"))) >= threshold))
    return docs.mapInArrow(run, docs.schema)
