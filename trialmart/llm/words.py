"""Vectorised text splitting for Arrow batches.

Texts are handled as one UTF-8 byte buffer per batch: words are found with byte masks, and
equal words are stored once, so that per-word work is done once for each distinct word of a
batch. Batches are cut into slices of bounded text size first, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once in a task; a single longer text forms a slice of its own.
SLICE_BYTES = 8 << 20

# Space, tab, newline, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text; skips empty batches."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(group))):
            yield batch.slice(start, end - start)


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Arrow strings over consecutive pieces of ``data``; ``starts`` has the end as its last value."""
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; an empty segment gives zero."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=kind)
    return out


@dataclass
class Words:
    """The words of some texts: text i has ``codes[offsets[i]:offsets[i + 1]]``, numbers in ``distinct``.

    ``starts`` has the byte at which each word starts.
    """

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are maximal runs of bytes other than white space, within one text."""
    inside = ~IS_SPACE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = ~inside[:-1]
    first[offsets] = True
    starts = np.flatnonzero(inside & first[:-1])
    kept = np.concatenate([[0], np.cumsum(np.add.reduceat(inside, starts, dtype=np.int64))]) if len(starts) else np.zeros(1, np.int64)
    encoded = strings(data[inside], kept).dictionary_encode()
    return Words(np.searchsorted(starts, offsets), encoded.indices.to_numpy(), encoded.dictionary, starts)


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at newlines, which are left out: the lines, and the offsets of each text's lines."""
    newline = data == 0x0A
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(newline) + 1]))
    starts = starts[starts < len(data)]
    kept = np.concatenate([[0], np.cumsum(np.add.reduceat(~newline, starts, dtype=np.int64))]) if len(starts) else np.zeros(1, np.int64)
    return strings(data[~newline], kept), np.searchsorted(starts, offsets)
