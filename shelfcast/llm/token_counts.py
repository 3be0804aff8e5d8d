"""Exact token counts of every prefix, by dynamic programming.

The BPE encoding of a prefix is the encoding of a shorter prefix plus one
token: the one vocabulary entry that ends there and that merging leaves apart
from the token before it. So one pass over a piece gives the last token and
the token count at every byte. An Aho-Corasick automaton lists the entries that
end at each byte. Counts, truncation points and budgets then need no further
encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfcast.llm.pieces import MOST_KEPT, ChunkedText, Results, split_pieces
from shelfcast.llm.storage import extended


def read_tokenizer(path: str) -> dict:
    """Vocabulary, merge ranks and special strings of a byte-level BPE tokenizer.json."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # The file writes each byte as a printable character: the printable bytes as themselves, the others from 256 on.
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    raw = {token: bytes(byte[c] for c in token) for token in spec["model"]["vocab"]}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    return {
        "tokens": list(raw.values()),
        "merges": [(raw[a], raw[b]) for a, b in merges],
        "special": [t["content"] for t in spec.get("added_tokens", [])],
    }


def _merged(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """Plain merging, for the few bytes of one token."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(pair, len(ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class PrefixCounter:
    """Token counts of texts and of their prefixes for one tokenizer.

    Tokens are numbered from 1; 0 stands for the start of a piece.
    """

    def __init__(self, tokenizer: dict):
        ranks = {pair: rank for rank, pair in enumerate(tokenizer["merges"])}
        # Merging never makes the other entries, so no text contains them.
        tokens = [token for token in tokenizer["tokens"] if _merged(token, ranks) == [token]]
        number = {token: k for k, token in enumerate(tokens, 1)}
        self.sizes = [0, *map(len, tokens)]
        self.merges = {(number[a], number[b]): rank for (a, b), rank in ranks.items() if a in number and b in number}
        #: The last merge that makes each token: rank, left part, right part.
        self.made = {number[a + b]: (rank, number[a], number[b]) for (a, b), rank in ranks.items() if a + b in number}
        self.ends = ahocorasick.Automaton()
        for token, k in number.items():
            self.ends.add_word(token.decode("latin-1"), k)
        self.ends.make_automaton()
        self.apart: dict[int, bool] = {}
        special = sorted(tokenizer["special"], key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.chunks = ChunkedText(self._chunk)
        self.pieces = Results(self._piece)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends with just these two.

        Goes back in time through the merges next to the border. The tokens
        that meet there at any time must not merge before the next merge on
        either side. Of equal ranks the leftmost merge comes first.
        """
        merges, made, never = self.merges, self.made, (-1, 0, 0)
        before = len(merges)  # only merges of lower rank come before the last undone one
        while True:
            if merges.get((left, right), before) < before:
                return False
            left_rank, _, left_end = made.get(left, never)
            right_rank, right_start, _ = made.get(right, never)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, before = left_end, left_rank
            else:
                right, before = right_start, right_rank + 1

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token count of each prefix of one piece, from none to all of its bytes."""
        counts, last, sizes, apart = [0], [0], self.sizes, self.apart
        done = 0
        for at, token in self.ends.iter(piece.decode("latin-1")):
            if at < done:
                continue  # the one token that ends here is found
            start = at + 1 - sizes[token]
            pair = last[start] << 32 | token
            fits = apart.get(pair)
            if fits is None:
                if len(apart) >= MOST_KEPT:
                    apart.clear()
                fits = apart[pair] = not last[start] or self._stay_apart(last[start], token)
            if fits:
                counts.append(counts[start] + 1)
                last.append(token)
                done = at + 1
        return counts

    def _piece(self, piece: str) -> int:
        return self.piece_counts(piece.encode())[-1]

    def _chunk(self, chunk: str) -> int:
        return sum(map(self.pieces.__getitem__, split_pieces(chunk)))

    def _parts(self, text: str) -> list[str]:
        """Text and special strings, in turn."""
        return self.special.split(text) if self.special else [text]

    def count(self, text: str) -> int:
        """Number of tokens of the whole text; each special string is one."""
        parts = self._parts(text)
        return len(parts) // 2 + sum(sum(self.chunks(part)) for part in parts[::2])

    def fit(self, text: str, budget: int) -> int:
        """Length of the longest prefix, in characters, with at most ``budget`` tokens.

        Prefixes that end in white space, inside a special string or inside
        an English ending such as ``'re`` are passed over, as cutting there splits the text anew.
        """
        ends = []  # characters and tokens before each piece, then the piece
        chars = used = 0
        for k, part in enumerate(self._parts(text)):
            for piece in [part] if k % 2 else split_pieces(part):
                if used >= budget:
                    break
                ends.append((chars, used, piece, k % 2 == 1))
                used += 1 if k % 2 else self._chunk(piece)
                chars += len(piece)
        if used <= budget and chars == len(text):
            return len(text)
        for chars, used, piece, special in reversed(ends):
            if special:
                if used + 1 <= budget:
                    return chars + len(piece)
                continue
            counts = self.piece_counts(piece.encode())
            whole = piece.startswith("'") and piece[1:].isalpha()
            for k, at in reversed(list(enumerate(accumulate(len(c.encode()) for c in piece), 1))):
                if used + counts[at] <= budget and not piece[k - 1].isspace() and (k == len(piece) or not whole):
                    return chars + k
        return 0


def _count(counters, text_col: str, budget: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counters.value  # later tasks of this process go on with what it has kept
        for batch in batches:
            counts, fits = [], []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                counts.append(counter.count(text))
                if budget is not None:
                    fits.append(len(text) if counts[-1] <= budget else counter.fit(text, budget))
            new = [pa.array(counts, pa.int64())] + [pa.array(fits, pa.int64())] * (budget is not None)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "n_tokens", "fit_chars"][: batch.num_columns + len(new)])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", budget: int | None = None) -> DataFrame:
    """Add ``n_tokens`` and, with a ``budget``, ``fit_chars`` to each row.

    n_tokens counts the tokens of the whole text without any added ones;
    special strings inside a text are one token each. fit_chars is the length
    of the longest prefix that keeps to the budget (see ``PrefixCounter.fit``).
    Null and empty texts have 0 of both. All rows and other columns stay;
    input columns with these names are replaced.
    """
    docs = docs.drop("n_tokens", "fit_chars")
    schema = extended(docs, n_tokens="long", **({} if budget is None else {"fit_chars": "long"}))
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(read_tokenizer(tokenizer_file)))
    return docs.mapInArrow(_count(counter, text_col, budget), schema)
