"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best segmentation maximises the sum of piece scores. The search keeps a window of open
positions only: as soon as all surviving paths pass through one boundary, the ids before it are
committed and forgotten. No piece has a space after another character, so paths always meet where
a word begins; equal words of a batch are therefore searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trialmart.llm.words import strings, text_buffer, text_slices

SPACE = "▁"

# What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0

# Words whose ids a task remembers between batches.
REMEMBERED = 200_000


class PieceModel:
    """Pieces and scores of a SentencePiece model file; built from its bytes, so that tasks need no file."""

    def __init__(self, content: bytes):
        self.content = content

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def pieces(self) -> dict[str, tuple[float, int]]:
        """The score and id of every piece that can stand for text."""
        m = self.processor
        return {m.id_to_piece(i).replace(SPACE, " "): (m.get_score(i), i) for i in range(m.get_piece_size())
                if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text, with length, score and id."""
        found = ahocorasick.Automaton()
        for piece, (score, i) in self.pieces.items():
            found.add_word(piece, (len(piece), score, i))
        found.make_automaton()
        return found

    @cached_property
    def window(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def words_apart(self) -> bool:
        """Whether no piece has a space after another character."""
        return not any(" " in piece.lstrip(" ") for piece in self.pieces)

    @cached_property
    def alone(self) -> np.ndarray:
        """For each byte, whether it is an ASCII character that no piece has, such as a newline."""
        used = set("".join(self.pieces).encode())
        return np.array([b < 128 and b not in used for b in range(256)])

    @cached_property
    def unknown_score(self) -> float:
        return min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY

    @cached_property
    def byte_ids(self) -> list[int]:
        """The ids of the 256 byte pieces, or none if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return ids if all(map(self.processor.is_byte, ids)) else []

    @cached_property
    def piece_bytes(self) -> pa.Array:
        """What each id stands for in a text."""
        m, of_byte = self.processor, {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        return pa.array([of_byte.get(i, b"" if m.is_control(i) else m.id_to_piece(i).replace(SPACE, " ").encode()) for i in range(m.get_piece_size())], pa.large_binary())

    def unknown(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.processor.unk_id()]


def segment(text: str, model: PieceModel) -> list[int]:
    """Ids of the best-scored segmentation of ``text``; of equal ones, that with the longest last piece.

    Pieces are met by their ends, longest first. An unknown character costs more than any piece, so
    that path is only taken where no other exists.
    """
    unknown, keep = model.unknown_score, 8 * model.window
    ids: list[int] = []
    base, best, back, entry = 0, [0.0], [0], [-1]  # position base + k of the text is at index k of the window
    for last, (length, score, piece) in model.matcher.iter(text):
        k = last + 1 - base
        while len(best) <= k:
            back.append(len(best) - 1)
            best.append(best[-1] + unknown)
            entry.append(-1)
        if (score := best[k - length] + score) > best[k]:
            best[k], back[k], entry[k] = score, k - length, piece
        if k > keep and length == 1:
            keep = k + model.window  # look again later if the paths haven't met
            if meet := _meeting(back, k - model.window + 1, k):
                ids += _path(text, base, back, entry, meet, model)
                base, best, back, entry = base + meet, best[meet:], [b - meet for b in back[meet:]], entry[meet:]
                keep = 8 * model.window
    for start in range(base + len(best) - 1, len(text)):
        back.append(start - base)
        entry.append(-1)
    return ids + _path(text, base, back, entry, len(text) - base, model)


def _meeting(back: list[int], first: int, last: int) -> int:
    """The last position that the paths to all positions from ``first`` to ``last`` share."""
    ends = set(range(first, last + 1))
    while len(ends) > 1:  # follow the farthest path back until all are one
        end = max(ends)
        ends.remove(end)
        ends.add(back[end])
    return ends.pop()


def _path(text: str, base: int, back: list[int], entry: list[int], end: int, model: PieceModel) -> list[int]:
    """Ids on the best path to a position of the window."""
    steps = []
    while end:
        steps.append(end)
        end = back[end]
    ids: list[int] = []
    for end in reversed(steps):
        ids += [entry[end]] if entry[end] >= 0 else model.unknown(text[base + back[end]])
    return ids


def encode(texts: pa.Array, model: PieceModel, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the offsets between the texts; null counts as empty.

    ``known`` remembers words between calls.
    """
    empty = pa.scalar("", pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), empty, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, empty))
    data, offsets = text_buffer(pc.replace_substring(texts, SPACE, " "))
    begins = np.zeros(len(data) + 1, bool)
    if model.words_apart:
        alone = model.alone[data]
        begins[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) | alone[1:] | alone[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    words = strings(data, starts).dictionary_encode() if len(data) else pa.array([], pa.large_string()).dictionary_encode()
    found = []
    for word in words.dictionary.to_pylist():
        if (ids := known.get(word)) is None:
            ids = segment(word, model)
            if len(known) < REMEMBERED and len(word) < 64:
                known[word] = ids
        found.append(ids)
    size = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum()))
    codes, at = words.indices.to_numpy(), np.cumsum(size) - size
    place = np.concatenate([[0], np.cumsum(size[codes])])
    ids = flat[np.repeat(at[codes] - place[:-1], size[codes]) + np.arange(place[-1])]
    return ids, place[np.searchsorted(starts, offsets)]


def decode(ids: np.ndarray, offsets: np.ndarray, model: PieceModel) -> pa.Array:
    """Texts from ids; the space that encoding puts before a text is taken off again."""
    parts = model.piece_bytes.take(pa.array(ids))
    _, ends, raw = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    raw, at = np.frombuffer(raw, np.uint8)[:ends[-1]] if ends[-1] else np.zeros(0, np.uint8), ends[offsets]
    full = at[1:] > at[:-1]
    kept = np.ones(len(raw), bool)
    kept[at[:-1][full]] = False
    return strings(raw[kept], at - np.concatenate([[0], np.cumsum(full)]))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, ids, restored) per row of ``docs``: the whole text's ids, and whether decoding them gives it back.

    Null and empty texts have no ids. Only texts with the model's own space sign (U+2581) aren't
    restored, as it reads as a space. Repeated rows stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            ids, offsets = encode(texts, model, known)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                                   pc.equal(decode(ids, offsets, model), texts)], ["doc_id", "ids", "restored"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, restored boolean")
