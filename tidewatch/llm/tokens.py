"""Token ids of texts by a tokenizer file, with frequent words encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tidewatch.llm.common import Lookup

#: Letters that Unicode normalisation leaves as they are, with at most one mark after them.
PLAIN_WORD = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level BPE files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    Tokenizers that drop white space give the same ids for a text as for its
    space-separated parts one after another.  For these, parts are encoded
    once and looked up afterwards; any other tokenizer gets the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_part = self._whole("Ab, c\n\n  d.") == b"".join(map(self._whole, ("Ab,", "c", "d.")))
        self.parts = Lookup(self._part)
        self.words = Lookup(self._word)
        self.plain = {}
        if self.by_part:
            table = _byte_characters()
            self.to_characters = str.maketrans({chr(b): c for b, c in table.items()})
            sample = "Überraschung"
            if self._word(sample.lower()) == self._whole(sample):
                self.plain = {mark: self._whole(mark) for mark in ("", *".,;:!?")}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        characters = word.encode().decode("latin-1").translate(self.to_characters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(characters)], "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if self.plain and (match := PLAIN_WORD.fullmatch(part)):
            return self.words[match[1].lower()] + self.plain[match[2]]
        return self._whole(part)

    def encode(self, text: str) -> bytes:
        if not self.by_part:
            return self._whole(text)
        return b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; tasks that share a worker share it."""
    return TextEncoder(path)
