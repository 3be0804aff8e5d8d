"""Deal a corpus into shards of equal weight by vector bin packing.

Rows with equal text form a group. Each group has a weight vector (bytes,
tokens, rows); the next one goes to the shard whose remaining capacity has the
highest dot product with it, so a shard that is short of bytes gets long texts
and one that is short of rows gets short ones.

Only bounded data reaches the driver: groups that weigh little are first
bundled by hash, and of heavy ones there can be few. A group is only split if
it outweighs a quarter of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

#: Bundles per shard. A group of more than one bundle's mean weight is placed by itself.
BUNDLES_PER_SHARD = 256
#: Pieces that a shard must have room for: a heavier group is split.
PIECES_PER_SHARD = 4


def pack(weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each weight vector (rows of ``weights``), heaviest first.

    Capacity is each dimension's total over the number of shards. Among the
    shards with room in every dimension the highest dot product with what
    they have left wins. If none has, the one with the most room in the first
    dimension does, so that one ends up the most even.
    """
    share = weights / np.maximum(weights.sum(axis=0), 1e-300) * shards
    left = np.ones((shards, weights.shape[1]))
    out = np.zeros(len(weights), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (left >= share[i]).all(axis=1)
        out[i] = np.where(fits, left @ share[i], -np.inf).argmax() if fits.any() else left[:, 0].argmax()
        left[out[i]] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards with near-equal bytes, tokens and rows.

    Returns (id_col, size, text_crc32, shard int, slot long). size is the
    UTF-8 length of the text plus 1, tokens are counted as runs of non-space characters, and slot
    numbers the rows of a shard from 0 without gaps. Equal texts share a shard unless
    their group outweighs a quarter of one; then its pieces are dealt one by
    one. A null text has size 1 and no tokens and groups with the empty text. Repeated rows stay. The
    result is the same for the same rows, whatever their order or partitions.
    """
    spark = docs.sparkSession
    text = F.coalesce(text_col, F.lit(""))
    # Of two rows with one id and one text it does not matter which comes first.
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.regexp_count(text, F.lit("\\S+")).cast("long").alias("tokens"),
    )
    rows = stored(rows, "shard-rows")
    bundles = shards * BUNDLES_PER_SHARD
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    if not total[2]:
        total = (1, 1, 1)
    total = [max(t or 0, 1) for t in total]

    groups = rows.groupBy("group").agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count("*").alias("n"))
    share = F.greatest(F.col("b") / total[0], F.col("t") / total[1], F.col("n") / total[2])
    # A heavy group weighs more than one bundle in some dimension, so there are at most 3 * bundles of them: few
    # enough to send to every task, which spares a hot group's rows a join in one place.
    # Its rows are numbered in as many tasks as it would fill bundles.
    heavy = groups.select("group", F.ceil(bundles * share).alias("cells"), F.ceil(PIECES_PER_SHARD * shards * share).alias("pieces")).where("cells > 1")
    part = F.pmod(F.xxhash64("id"), "cells")
    light = F.pmod("group", F.lit(bundles))
    cell = F.when(F.col("cells").isNull(), light).otherwise(F.xxhash64("group", part))
    piece = F.when(F.col("cells").isNull(), light).otherwise(F.xxhash64("group", F.pmod(part, "pieces"), F.lit("piece")))
    placed = rows.join(F.broadcast(heavy), "group", "left").select("id", "size", "text_crc32", "tokens", cell.alias("cell"), piece.alias("piece"))
    placed = stored(placed, "shard-pieces")
    cells = placed.groupBy("cell", "piece").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("piece", "cell").collect()
    _, owner = np.unique([c[1] for c in cells], return_inverse=True)
    weights = np.array([c[2:] for c in cells], dtype=float).reshape(-1, 3)
    pieces = np.array([np.bincount(owner, w) for w in weights.T]).T
    shard = pack(pieces, shards)[owner] if cells else owner

    places, taken = [], [0] * shards
    for (name, _, _, _, count), s in zip(cells, shard.tolist()):
        places.append((name, s, taken[s]))
        taken[s] += count
    places = spark.createDataFrame(places, "cell long, shard int, first long")
    within = Window.partitionBy("cell").orderBy("id", "text_crc32", "size")
    slot = F.col("first") + F.row_number().over(within) - 1
    return placed.join(F.broadcast(places), "cell").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.alias("slot"))
