"""Texts to token ids with the tokenizers library, in groups of bounded memory.

Text is cut where the tokenizers' own rules always cut, and each distinct piece
is encoded once and remembered. A text's ids are those of its pieces in order.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

GROUP_CHARS = 1 << 19  # characters encoded at a time; one longer text makes its own group
REMEMBERED = 200_000  # pieces kept between groups; beyond that all are forgotten
LONGEST = 40  # longer pieces are encoded but not remembered between groups

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A run of Latin letters up to a space or common mark, else all up to the next space, else a space.
PIECE = re.compile(rf" ?[{LETTERS}]+(?=[ ,.;:!?\n]|\Z)| ?[^ ]+| ")
WORD = re.compile(f" ?[{LETTERS}]+")
# A space that other white space surrounds: tokenizers may join the run, so such texts stay whole.
JOINED = re.compile(r" (?=\s|\Z)(?<!\S )")


class PieceEncoder:
    """Encodes texts by their distinct pieces, with the same ids as encoding them whole.

    A piece of Latin letters is a single word to the tokenizer, so it goes straight
    to its model, in the form that the tokenizer's own rules give to each letter.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        self.model = self.tokenizer.model
        letters = filter(WORD.fullmatch, map(chr, range(ord("A"), 256)))
        self.forms = str.maketrans({" ": self._form(" a").removesuffix("a")} | {x: self._form(x) for x in letters})
        self.known: dict[str, bytes] = {}

    def _form(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _word(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece.translate(self.forms))]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        pieces = [[text] if JOINED.search(text) else PIECE.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        other = []
        for piece in set().union(*pieces).difference(self.known):
            if WORD.fullmatch(piece):
                self.known[piece] = self._word(piece)
            else:
                other.append(piece)
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update(zip(other, (array("I", x.ids).tobytes() for x in found), strict=True))
        ids = [b"".join(map(self.known.__getitem__, cut)) for cut in pieces]
        for piece in other:
            if len(piece) > LONGEST:
                del self.known[piece]
        return ids


_load = functools.cache(PieceEncoder)


def groups(texts):
    """Cut a column of texts (null: empty) into lists of about GROUP_CHARS characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_groups(texts, path: str, end_id: int = 0):
    """Yield lists of the texts' ids, each an unsigned 32-bit array that ends with ``end_id``."""
    end = array("I", [end_id]).tobytes()
    for group in groups(texts):
        yield [np.frombuffer(ids + end, dtype="<u4") for ids in _load(path).encode(group)]


def encode(texts, path: str, end_id: int = 0):
    """Yield the ids of each text as an unsigned 32-bit array that ends with ``end_id``."""
    for group in encode_groups(texts, path, end_id):
        yield from group
