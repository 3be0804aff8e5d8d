"""Hash the words of many texts at once with NumPy.

Works on the UTF-8 buffer that Arrow hands to a task, so no Python string is
made per word. A word is a run of bytes other than space and ``\\t \\n \\v \\f
\\r``; the letters A-Z count as a-z. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(2 * n, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offsets of its rows.

    Null rows have no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` bytes; a longer row is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the offsets of each row's words."""
    if len(data) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _IS_SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    cuts = offsets[:-1]
    cuts = cuts[cuts < len(data)]
    starts[cuts] = ~space[cuts]
    starts = np.flatnonzero(starts)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.concatenate([np.zeros(starts[0], dtype=np.int64), np.repeat(starts, lengths)])
    terms = _BYTE_CODE[_LOWER[data]] * _powers_up_to(int(place.max()) + 1)[place]
    terms[space] = 0
    return mix(np.add.reduceat(terms, starts)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``width`` words.

    A row of fewer words has its whole word sequence as its one element; a
    row without words has none.
    """
    words, bounds = hash_words(data, offsets)
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for k in range(width):
            runs = runs * _BASE + words[k : k + len(runs)]
        runs = mix(runs)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= width:
            yield np.unique(runs[low : high - width + 1])
        elif high > low:
            whole = np.full(1, high - low, dtype=np.uint64)
            for k in range(low, high):
                whole = whole * _BASE + words[k]
            yield mix(whole)
        else:
            yield words[:0]
