"""Byte-level BPE encoding and decoding with segment trees.

A piece of text starts as single bytes. The tree's leaves are byte positions
and hold the merge rank of the token that starts there with its right
neighbour; each inner node holds the smaller of its two children, so the root
is the leftmost pair of lowest rank. A merge updates three leaves, so a piece
of n bytes takes O(n log n) steps, however long it is. Pieces of similar
length merge side by side, as rows of one NumPy array.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.pieces import MOST_KEPT, ChunkedText, split_pieces
from shelfcast.llm.storage import extended

_NEVER = 1 << 62
#: Rows encoded at once; keeps a task's memory near the size of a few hundred texts.
ROWS = 500
#: Leaves of the segment trees held at once, at some 80 bytes each; a longer piece is merged by itself.
MOST_LEAVES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Encoder:
    """Encode texts with one vocabulary; each distinct piece is merged once and kept."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], dtype=np.int64)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.chunks = _Numbers(), ChunkedText(self._chunk)
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _chunk(self, chunk: str) -> list[int]:
        return list(map(self.numbers.__getitem__, split_pieces(chunk)))

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """Leaf values: merge rank, then position; ids of -1 never merge."""
        pair = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.merged[found] * leaves + at, _NEVER)

    def _merge(self, pieces: list[bytes], leaves: int) -> list[np.ndarray]:
        """Token ids of pieces of at most ``leaves`` bytes: always merge the leftmost pair of lowest rank."""
        # One more column on each side stands for what lies outside a piece.
        n, width = len(pieces), leaves + 2
        sizes = np.array(list(map(len, pieces)))
        inside = np.arange(leaves) < sizes[:, None]
        ids = np.full((n, width), -1)
        ids[:, 1:-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        tree = np.full((n, 2 * leaves), _NEVER)
        tree[:, leaves:] = self._leaf(ids[:, 1:-1], ids[:, 2:], np.arange(leaves), leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        flat_ids, flat_tree, flat_after, flat_before = (x.reshape(-1) for x in (ids, tree, after, before))
        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < _NEVER], best[best < _NEVER]
            if not len(rows):
                break
            start, root = rows * width, rows * 2 * leaves
            at = best % leaves + 1
            gone = flat_after[start + at]
            right, left = flat_after[start + gone], flat_before[start + at]
            token = best // leaves
            flat_ids[start + at], flat_ids[start + gone] = token, -1
            flat_after[start + at], flat_before[start + right] = right, at
            node = root + leaves - 1
            flat_tree[node + gone] = _NEVER
            flat_tree[node + at] = self._leaf(token, flat_ids[start + right], at - 1, leaves)
            inner = left > 0
            flat_tree[(node + left)[inner]] = self._leaf(flat_ids[start + left], token, left - 1, leaves)[inner]
            roots = np.concatenate([root, root, root[inner]])
            k = np.concatenate([gone, at, left[inner]]) + leaves - 1
            while k[0] > 1:
                k >>= 1
                child = roots + 2 * k
                flat_tree[roots + k] = np.minimum(flat_tree[child], flat_tree[child + 1])
        kept = ids >= 0
        return np.split(ids[kept].astype(np.int32), np.cumsum(kept.sum(axis=1))[:-1])

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece; a piece that is a token stays whole."""
        out: list = [None] * len(pieces)
        groups: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is None:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
            else:
                out[k] = np.array([whole], dtype=np.int32)
        for leaves, members in groups.items():
            at_once = max(1, MOST_LEAVES // leaves)
            for low in range(0, len(members), at_once):
                some = members[low : low + at_once]
                for k, ids in zip(some, self._merge([pieces[k] for k in some], leaves)):
                    out[k] = ids
        return out

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's begin and end."""
        if len(self.numbers) > MOST_KEPT or len(self.ids) > 8 * MOST_KEPT:
            self._forget()
        used = [np.fromiter(chain.from_iterable(self.chunks(text)), dtype=np.int64) for text in texts]
        new = self.encode_pieces([piece.encode() for piece in islice(self.numbers, len(self.ends) - 1, None)])
        if new:
            self.ids = np.concatenate([self.ids, *new])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(list(map(len, new))))
        pieces = np.concatenate([np.zeros(0, dtype=np.int64), *used])
        first, sizes = self.ends[pieces], self.ends[pieces + 1] - self.ends[pieces]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0, *map(len, used)])]


def _encode(encoders, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoders.value  # later tasks of this process go on with what it has kept
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                rows = batch.slice(low, ROWS)
                ids, ends = encoder([text or "" for text in rows.column(text_col).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "token_ids"])

    return run


def encode(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>), the BPE encoding of each whole text.

    Each match of the split pattern is encoded by itself; there are no
    special tokens, strings that look like them are text. Null and empty texts
    have no tokens. All columns and rows stay; an input column named
    token_ids is replaced. The vocabulary must hold all 256 single bytes.
    """
    docs = docs.drop("token_ids")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(rank_file)))
    schema = extended(docs, token_ids="array<int>")
    return docs.mapInArrow(_encode(encoder, text_col), schema)


def _decode(tokens, ids_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                rows = batch.slice(low, ROWS)
                texts = [None if ids is None else b"".join(map(table.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())) for ids in rows.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    return run


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the ids of each row stand for.

    Null ids give null, an empty list gives no bytes; an unknown id raises
    KeyError. Bytes, not text: a cut list of ids may end inside a character.
    """
    encoded = encoded.drop("decoded")
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    schema = extended(encoded, decoded="binary")
    return encoded.mapInArrow(_decode(encoded.sparkSession.sparkContext.broadcast(tokens), ids_col), schema)


def ids_digest(ids_col: str = "token_ids"):
    """SHA-256 (hex) of the decimal ids joined by one space."""
    return F.sha2(F.array_join(F.col(ids_col).cast("array<string>"), " ").cast("binary"), 256)
