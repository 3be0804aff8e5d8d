"""Vector codes against measuring all distances, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from shelfcast.llm import queries, vector_codes


def plain(rows, parts, entries, rounds, width, scale=256):
    """Codes, errors and codebooks with every distance measured, in Python's whole numbers."""
    vectors = [[math.floor(scale * x) for x in v] + [0] * (parts * width - len(v)) for _, v in rows]
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], vectors[i]))[:entries]
    books = [[c[i] for i in order] for c in cut]
    for k in range(rounds + 1):
        near = [[min((sum((a - b) ** 2 for a, b in zip(x, e)), j) for j, e in enumerate(book)) for x in c] for c, book in zip(cut, books)]
        if k < rounds:
            for c, book, found in zip(cut, books, near):
                for j in range(len(book)):
                    mine = [x for x, (_, i) in zip(c, found) if i == j]
                    book[j] = [sum(x) // len(mine) for x in zip(*mine)] if mine else book[j]
    return [(r[0], bytes(n[i][1] for n in near), sum(n[i][0] for n in near)) for i, r in enumerate(rows)], books


def test_codes_are_exact(spark):
    rng = random.Random(6)
    grid = [0.0, 0.01, -0.01, 0.5, -0.5, 1.0]
    rows = [(i // 2, [rng.choice(grid) if i % 3 else rng.gauss(0, 1) for _ in range(12)]) for i in range(600)]
    rows += [rows[5]] * 200 + [(-3, [0.1] * 5), (9999, []), (10**12, [1e30, -1e30] + [0.0] * 10)]
    data = spark.createDataFrame([(i, v, "mine") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(5)
    clipped = [(i, [max(min(x, 2**20), -(2**20)) for x in v]) for i, v in rows]
    for entries, rounds in ((20, 2), (3, 1), (1, 0)):
        found, books = vector_codes.compress_vectors(data, 4, entries, rounds)
        want, expected = plain(clipped, 4, entries, rounds, 3)
        assert books.tolist() == expected
        assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == sorted(want)


def test_bounds_leave_out_most_entries():
    rng = np.random.default_rng(7)
    parts, entries = rng.integers(-100, 100, (2000, 4)), rng.integers(-100, 100, (64, 4))
    pivots = vector_codes.pivots_of(entries[None])[0]
    places, squares, evaluated = vector_codes.nearest_entries(parts, vector_codes.distances(parts, pivots).astype(np.float32), entries, pivots)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (places == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()
    assert evaluated < every.size / 2


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, 0.25], None), (None, [0.5, 0.25], 2), (2, None, 1), (3, [0.5, None], 1), (4, [float("nan"), 0.0], 1), (5, [0.0, float("-inf")], 1)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error int")
    found, books = vector_codes.compress_vectors(data, 2)
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in found.collect()), key=str) == [(1, b"\0\0", 0), (None, b"\0\0", 0)]
    assert books.tolist() == [[[128], [128]], [[64], [64]]]
    found, books = vector_codes.compress_vectors(data.limit(0))
    assert found.count() == 0 and books.shape[1] == 0 and found.columns == ["vec_id", "code", "error"]


def test_query_adds_errors_up_by_label(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(32)], rng.choice([None, 0, 1])) for i in range(150)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = plain([r[:2] for r in rows], 16, 64, 2, 2)
    sums = {label: sum(e for (_, _, e), r in zip(want, rows) if r[2] == label) for label in (None, 0, 1)}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = queries.vector_codes_with_errors(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(i, code.hex(), error, sums[rows[i][2]], digest) for i, code, error in want]
