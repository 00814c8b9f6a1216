"""Splitting whole texts for byte-level tokenizers, with a memory of words.

The split pattern of these tokenizers always starts a new piece at a single
space that stands between two characters other than white space.  A text can
therefore be cut there, and the pieces of each part, its space included, found
and tokenized on their own.  Parts repeat throughout a corpus, so their
results are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _Shifted(Exception):
    """A part ends in white space, so the next space isn't a boundary."""


class PartMemo(dict):
    """Results of ``work`` by part, computed on first use.

    Holds at most ``most`` parts and starts afresh beyond that; parts longer
    than ``longest`` characters are computed each time.
    """

    def __init__(self, work: Callable[[str], object], most: int = 1_000_000, longest: int = 100):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest

    def __missing__(self, part: str):
        if not part or part[-1].isspace():
            raise _Shifted
        made = self.work(" " + part)
        if len(part) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[part] = made
        return made

    def of_text(self, text: str) -> list:
        """The results for the parts of ``text``, in order."""
        if not text:
            return []
        first, *parts = text.split(" ")
        if not parts:
            return [self.work(first)]
        try:
            if first and first[-1].isspace():
                raise _Shifted
            last = self.work(" " + parts.pop())
            return [self.work(first), *map(self.__getitem__, parts), last]
        except _Shifted:  # runs of white space: find the true boundaries
            first, *parts = _LONE_SPACE.split(text)
            return [self.work(first), *(self.work(" " + p) for p in parts)]
