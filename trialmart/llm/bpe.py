"""Token ids of many distinct words at once, for a byte-pair vocabulary with word ends.

The vocabulary file is one of the ``tokenizers`` library. Its pre-tokenizer never joins words
across white space, so the ids of a text are those of its words in a row, and each distinct word
of a batch is encoded once. Words in Latin letters go through ``tiktoken``, which merges the same
vocabulary several times faster; all others go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"

# How the vocabulary's pre-tokenizer cuts a word, after lower-casing.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# Control characters, letters beyond the Latin blocks, and special tokens.
_UNUSUAL = r"[^!-\x{24F}]|[\x{7F}-\x{A0}\x{130}]|<\|"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes words; built from the text of a vocabulary file, so that tasks need no file."""

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        """A space stands for the end of a word; words hold none, and its pairs come first in the merges."""
        byte, ranks = _byte_of_symbol(), {}
        for token, number in json.loads(self.definition)["model"]["vocab"].items():
            if not token.startswith("<|"):
                stem = token.removesuffix(WORD_END)
                ranks[bytes(byte[c] for c in stem) + b" " * (stem != token)] = number
        return tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the offsets between the words."""
        unusual = pa.compute.match_substring_regex(words, _UNUSUAL).to_numpy(zero_copy_only=False)
        plain = "\n".join(words.filter(pa.array(~unusual)).to_pylist()) + "\n"
        ids = self._fast.encode_to_numpy(_PARTS.sub(r"\g<0> ", plain.lower()), disallowed_special=())
        breaks = np.flatnonzero(ids == self._fast.encode_single_token(b"\n"))[:int((~unusual).sum())]
        rest = [e.ids for e in self._exact.encode_batch_fast(words.filter(pa.array(unusual)).to_pylist(), add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[~unusual] = np.diff(breaks, prepend=-1) - 1
        sizes[unusual] = [len(r) for r in rest]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out, from_rest = np.empty(ends[-1], np.uint32), np.repeat(unusual, sizes)
        kept = np.ones(len(ids), bool)
        kept[breaks] = False
        out[~from_rest] = ids[kept][:int((~from_rest).sum())]
        out[from_rest] = [i for r in rest for i in r]
        return out, ends
