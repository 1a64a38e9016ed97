"""Token ids of whole texts for a tokenizer that treats words separately.

The tokenizer drops white space and never joins tokens across it, so a text's
ids are those of its space-separated words in order. Each distinct word is
encoded once and remembered, which is several times faster than encoding texts.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 400_000  # words; the memory is emptied beyond this
#: Latin letters with an optional full stop or comma: lower-casing and splitting are plain for these.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in shown}
    return table | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in table)}


class WordTokens(dict):
    """Maps a word to its ids as bytes of unsigned 32-bit little-endian integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.marks = {m: self._full(m) for m in ".,"} | {"": b""}

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain is None:
            ids = self._full(word)
        elif plain[2] or not word.islower():
            ids = self[plain[1].lower()] + self.marks[plain[2]]
        else:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(shown)])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
