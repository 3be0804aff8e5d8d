"""Split text into the pieces that byte-level BPE encodes one by one, with a cache of their results."""

from __future__ import annotations

import os
from collections.abc import Callable

import regex

#: Split pattern of the public byte-level vocabularies, with white space as Unicode's White_Space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_PIECES = regex.compile(SPLIT_PATTERN)
_GAPS = regex.compile(r"(\p{White_Space}{2,})")
#: Longer chunks are rare, so keeping their results would only fill the memory.
LONGEST_KEPT = 64
MOST_KEPT = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pieces(text: str) -> list[str]:
    """Every match of the split pattern, in order; together they are the text."""
    return _PIECES.findall(text)


class Results(dict):
    """What ``make`` returns for ``prefix`` and a key, kept for short keys."""

    def __init__(self, make: Callable, prefix: str = ""):
        self.make, self.prefix = make, prefix

    def __missing__(self, chunk: str):
        value = self.make(self.prefix + chunk)
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[chunk] = value
        return value


class ChunkedText:
    """Apply ``make`` to the chunks between single spaces and keep what it returned for each.

    A single space between two other characters always starts a new piece, so
    texts can be cut there before the pattern runs; in longer white space the
    last character alone belongs to what follows.
    """

    def __init__(self, make: Callable):
        self.first, self.spaced = Results(make, ""), Results(make, " ")

    def __call__(self, text: str) -> list:
        """The results of all chunks, in the order of the text."""
        out: list = []
        parts = _GAPS.split(text)
        for k in range(0, len(parts), 2):
            spaced = False
            if k:
                gap = parts[k - 1]
                if not parts[k]:  # at the end of the text the gap is one piece
                    out.append(self.first[gap])
                    continue
                out.append(self.first[gap[:-1]])
                spaced = gap[-1] == " "
                if not spaced:
                    out.append(self.first[gap[-1]])
            head, *rest = parts[k].split(" ")
            if head or spaced:
                out.append((self.spaced if spaced else self.first)[head])
            out += map(self.spaced.__getitem__, rest)
        return out
