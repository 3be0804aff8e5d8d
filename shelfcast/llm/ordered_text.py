"""Digests over the texts of a group, row after row, without gathering the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import extended


def digest_groups(df: DataFrame, key: str, kept: list[str], pieces: dict[str, Column], sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per group: ``kept`` columns of its first row, ``sums`` over it, and a SHA-256 for each of ``pieces``.

    A digest covers the pieces of all rows of the group, one after the other,
    as lowercase hex; null pieces add nothing. The rows of each group must
    already lie side by side in one partition, in the order to digest. They are
    read as a stream, so a group may be larger than memory. Groups without a
    key form one group.
    """
    sums = sums or {}
    names, n, added, hashed = [*sums, *pieces], 1 + len(kept), len(sums), len(pieces)
    rows = df.select(key, *kept, *[c.cast("long").alias(f"_sum_{k}") for k, c in sums.items()], *[c.cast("binary").alias(f"_piece_{k}") for k, c in pieces.items()])
    schema = extended(df.select(key, *kept), **{k: "long" for k in sums}, **{k: "string" for k in pieces})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, current, totals, hashes = None, None, [], []

        def ended() -> pa.RecordBatch:
            found = [pa.array([t], pa.int64()) for t in totals] + [pa.array([h.hexdigest()]) for h in hashes]
            return pa.RecordBatch.from_arrays([*first.columns, *found], names=[*first.schema.names, *names])

        for batch in batches:
            done, keys = [], batch.column(0).to_pylist()
            counts = [batch.column(n + i).to_pylist() for i in range(added)]
            texts = [batch.column(n + added + i).to_pylist() for i in range(hashed)]
            for i, value in enumerate(keys):
                if first is None or value != current:
                    if first is not None:
                        done.append(ended())
                    current, totals, hashes = value, [0] * added, [hashlib.sha256() for _ in range(hashed)]
                    first = batch.select(range(n)).slice(i, 1)
                totals = [t + (column[i] or 0) for t, column in zip(totals, counts)]
                for h, column in zip(hashes, texts):
                    h.update(column[i] or b"")
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
        if first is not None:
            yield ended()

    return rows.mapInArrow(run, schema)
