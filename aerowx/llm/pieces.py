"""Tokenizing by pieces: a text is cut before each space that a word follows, and each distinct piece is encoded once.

The byte-level pre-tokenizer always cuts there itself, so the ids of the pieces, one after another,
are the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import numpy as np

#: A space that does not begin a piece.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
PIECE_START = re.compile(r" (?=\S)")
#: Pieces remembered at a time by one worker.
MOST_PIECES = 800_000
#: Pieces encoded as one text.
TOGETHER = 100


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, a few MB, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceTable:
    """What ``value_of(ids)`` gives for pieces, remembered for the pieces seen lately."""

    def __init__(self, definition: str, value_of: Callable[[list[int]], Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # a byte-level vocabulary writes a leading space as this letter
        self.after_space = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.value_of = value_of
        self.known: dict[str, Any] = {}

    def split(self, text: str) -> list[str]:
        """The pieces of a text; all but the first have lost their leading space."""
        return PIECE_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")

    def learn(self, pieces: Iterable[str]) -> None:
        """Encodes the pieces not known yet, each with its leading space."""
        pieces = pieces if isinstance(pieces, set) else set(pieces)
        new = list(pieces.difference(self.known))
        if new and len(self.known) + len(new) > MOST_PIECES:
            self.known, new = {}, list(pieces)
        plain = [p for p in new if " " not in p]
        rest = [p for p in new if " " in p]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for begin in range(0, len(groups), TOGETHER):
            part = groups[begin : begin + TOGETHER]
            for group, ids in zip(part, self.encoded(map(" ".join, part)), strict=True):
                # these pieces hold no other space, so each begins at a token with a leading one
                cuts = [*np.flatnonzero(self.after_space[ids]).tolist(), len(ids)]
                if len(cuts) == len(group) + 1 and cuts[0] == 0:
                    self.known.update(zip(group, self.values_between(ids, cuts), strict=True))
                else:
                    rest += group
        for begin in range(0, len(rest), 10_000):
            part = rest[begin : begin + 10_000]
            self.known.update(zip(part, map(self.value_of, self.encoded(part)), strict=True))

    def values_between(self, ids: list[int], cuts: list[int]) -> list[Any]:
        """The value of each run of ids from one cut to the next."""
        whole = self.value_of(ids)
        if isinstance(whole, bytes):  # ids of equal width, so the runs' bytes are cut from those of all
            width = len(whole) // len(ids)
            places = [width * c for c in cuts]
            return [whole[i:j] for i, j in zip(places[:-1], places[1:], strict=True)]
        return [self.value_of(ids[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def encoded(self, pieces: Iterable[str]) -> list[list[int]]:
        """The ids of each piece with its leading space."""
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]

    def first(self, piece: str) -> Any:
        """The value of a text's first piece, which has no space before it."""
        return self.value_of(self.tokenizer.encode(piece, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def piece_table(definition: str, value_of: Callable[[list[int]], Any]) -> PieceTable:
    """One table per worker process and kind of value, so that pieces encoded for one task are known to the next."""
    return PieceTable(definition, value_of)
