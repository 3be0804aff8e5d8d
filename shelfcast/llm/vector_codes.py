"""Vectors compressed to one byte per part, with exact nearest codebook entries.

Vectors are scaled to whole numbers and cut into equal parts; every part
position has a codebook, and a part is stored as the number of its nearest
entry. Codebooks are learned in rounds that assign all parts and move each
entry to the mean of its parts.

The search for the nearest entry uses fixed pivots. Distances from parts to the
pivots are computed once and stored with the vectors. In each round only the
few entries are measured against the pivots; by the triangle inequality, the
difference of two distances to one pivot is a lower bound for the distance of
part and entry. The entry with the lowest bound is evaluated first, and then
only those whose bound does not exceed what it gave.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import extended, stored

#: Pivots per part position.
PIVOTS = 4
#: Components beyond this size, after scaling, count as this.
LARGEST = 1 << 28
#: Vectors that a task compares at once.
BLOCK = 4096


def scaled_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows with a whole vector, as (row, v): the other columns and floor(scale * x) for each component."""
    x = F.col(vector_col)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(scale * c.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(x.isNotNull() & sound).select(F.struct(*[c for c in vectors.columns if c != vector_col]).alias("row"), whole.alias("v"))


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors of a column cut into parts: (part, vector, component). Short ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), parts * width), dtype=np.int64)
    filled[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
    return filled.reshape(len(column), parts, width).transpose(1, 0, 2)


def pivots_of(codebooks: np.ndarray) -> np.ndarray:
    """Entries far apart from each other, for each part position."""
    chosen = []
    for entries in codebooks:
        places = [0]
        while len(places) < min(PIVOTS, len(entries)):
            away = ((entries[:, None] - entries[places]) ** 2).sum(axis=2).min(axis=1)
            places.append(int(away.argmax()))
        chosen.append(entries[places])
    return np.array(chosen)


def distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((parts[:, None] - pivots) ** 2).sum(axis=2, dtype=np.float64))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry (the first of equally near ones), its squared distance, and how many were evaluated."""
    from_pivots = distances(entries, pivots)
    bounds = np.abs(to_pivots[:, None, 0] - from_pivots[:, 0])
    for p in range(1, from_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, None, p] - from_pivots[:, p]), out=bounds)
    first = bounds.argmin(axis=1)
    limit = np.sqrt(((parts - entries[first]) ** 2).sum(axis=1, dtype=np.float64))
    # The stored distances are rounded to seven digits.
    slack = 1e-3 + 1e-6 * (to_pivots.max(axis=1) + from_pivots.max())
    rows, places = np.nonzero(bounds <= (limit + slack)[:, None])
    exact = ((parts[rows] - entries[places]) ** 2).sum(axis=1)
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    least = np.minimum.reduceat(exact, starts)
    hits = np.flatnonzero(exact == least[rows])
    best = hits[np.unique(rows[hits], return_index=True)[1]]
    return places[best], least, len(rows) + len(parts)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            to_pivots = block.column("to_pivots").flatten().to_numpy().reshape(block.num_rows, parts, -1)
            yield block, _parts(block.column("v"), parts, width), to_pivots.transpose(1, 0, 2)


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part, entry, component).

    Codebooks start as the vectors with the smallest ids. Each round assigns
    all parts and replaces entries by the floored means of their parts; entries
    without parts stay. The result has the input's other columns, ``code`` (one
    byte per part) and ``error``, the squared distances summed over the parts.
    Input columns of these names are replaced.

    Rows whose vector is null or holds a null or non-finite component are left
    out. Short vectors count as filled up with zeros, as do all if their length
    is no multiple of ``parts``. Repeated rows count each by itself; null ids
    come last. Without any vector, the codebooks have no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a byte numbers 1 to 256 entries")
    data = scaled_vectors(vectors.drop("code", "error"), vector_col, scale)
    width = math.ceil((data.agg(F.max(F.size("v"))).first()[0] or 0) / parts)
    least = data.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    codebooks = _parts(least.column("v").combine_chunks(), parts, width) if least.num_rows else np.zeros((parts, 0, width), dtype=np.int64)
    schema = extended(data.select("row.*"), code="binary", error="long")
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], schema), codebooks
    pivots = pivots_of(codebooks)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch.column("v"), parts, width)
            found = np.stack([distances(p, q) for p, q in zip(cut, pivots)], axis=1).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * found[:1].size, pa.int32()), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["row", "v", "to_pivots"])

    measured = stored(data.mapInArrow(measure, extended(data, to_pivots="array<float>")), "vector-parts")
    for _ in range(rounds):
        codebooks = _moved(measured, codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, cut, to_pivots in _blocks(batches, parts, width):
            found = [nearest_entries(*args)[:2] for args in zip(cut, to_pivots, codebooks, pivots)]
            codes = np.stack([places for places, _ in found], axis=1).astype(np.uint8)
            errors = sum(squares for _, squares in found)
            made = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays([*block.column("row").flatten(), *made], names=schema.names)

    return measured.mapInArrow(encode, schema), codebooks


def _moved(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Entries at the floored means of the parts nearest to them. Tasks send one sum per component."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for _, cut, to_pivots in _blocks(batches, parts, width):
            for p in range(parts):
                places = nearest_entries(cut[p], to_pivots[p], codebooks[p], pivots[p])[0]
                counts[p] += np.bincount(places, minlength=entries)
                for d in range(width):
                    totals[p, :, d] += np.bincount(places, weights=cut[p][:, d], minlength=entries).astype(np.int64)
        places = np.arange(codebooks.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()), pa.array(counts.repeat(width))], names=["place", "total", "n"])

    sums = measured.mapInArrow(add_up, "place long, total long, n long").where("n > 0")
    moved = codebooks.copy().reshape(-1)
    for place, total, n in sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")), F.sum("n")).collect():
        moved[place] = int(total) // n
    return moved.reshape(codebooks.shape)
