"""Exact top-k inner products with one KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard builds a KD-tree by
median splits and keeps a tight bounding box per node. A query walks the tree
best first: the corner of a box that suits it best bounds every score inside,
and the walk ends when no open box can beat the query's k-th score. Queries
first search their own shard; the k-th score found there goes with them to the
others, which then open few boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

#: Vectors per shard, on average, and per leaf at most.
SHARD_ROWS = 4096
LEAF_ROWS = 512


class KDTree:
    """Median-split tree over integer vectors, held as exact floats."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if len(ids):
            self._build(ids, vectors)
            self.low, self.high = (np.array([b[k] for b in self.boxes]) for k in (0, 1))

    def _build(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        node, low, high = len(self.boxes), vectors.min(axis=0), vectors.max(axis=0)
        self.boxes.append((low, high))
        self.children.append(None)
        if len(ids) <= LEAF_ROWS or (low == high).all():
            self.leaves[node] = ids, vectors
            return node
        order = np.argpartition(vectors[:, (high - low).argmax()], len(ids) // 2)
        left, right = np.split(order, [len(ids) // 2])
        self.children[node] = self._build(ids[left], vectors[left]), self._build(ids[right], vectors[right])
        return node

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) of at least ``floor``, ties to smaller ids, without ``own``."""
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not self.boxes:
            return ids, scores
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        bounds = self.high @ up + self.low @ down
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= floor:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            leaf_ids, vectors = self.leaves[node]
            got = vectors @ query
            fits = (got >= floor) & (leaf_ids != own)
            if not fits.any():
                continue
            ids, scores = np.append(ids, leaf_ids[fits]), np.append(scores, got[fits])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = max(floor, scores[-1])
        return ids, scores


def _search_shards(k: int, width: int):
    """Rows of a shard come vectors first, then the queries sent there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            ids, floors = batch.column("vec_id").to_numpy(), batch.column("floor").to_numpy(zero_copy_only=False)
            lists = batch.column("v")
            sizes = np.diff(lists.offsets.to_numpy())
            vectors = np.zeros((len(ids), width))
            vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            cuts = np.flatnonzero(np.append(True, (shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1]))).tolist()
            for low, high in zip(cuts, [*cuts[1:], len(ids)]):
                if shards[low] != shard:
                    shard, held, tree = shards[low], [], None
                if not asks[low]:
                    held.append((ids[low:high], vectors[low:high]))
                    continue
                if tree is None:
                    tree = KDTree(*(np.concatenate([h[i] for h in held]) for i in (0, 1))) if held else KDTree(ids[:0], vectors[:0])
                    held = []
                found = [tree.search(ids[i], vectors[i], k, floors[i]) for i in range(low, high)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids[low:high], [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Components are first turned into floor(scale * x), so scores are exact
    whole numbers; ties go to the smaller id. Returns (query_id, rank int from 1,
    vec_id, score long), fewer than k rows only if there are fewer vectors.
    Null ids, null vectors and vectors with a null or non-finite component
    take no part; shorter vectors count as filled up with zeros. Repeated rows of
    vectors count each by itself, repeated queries once. Other columns are ignored.
    """
    spark = vectors.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        v = F.transform(x, lambda c: F.floor(scale * c.cast("double")).cast("double"))
        return df.where(F.col(id_col).isNotNull() & x.isNotNull() & sound).select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))

    data = whole(vectors)
    asked = whole(queries).distinct()
    count = data.count()
    width = data.select("v").union(asked.select("v")).agg(F.max(F.size("v"))).first()[0]
    shards = max(1, -(-count // SHARD_ROWS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = data.select("vec_id", "v", home.alias("shard"), F.lit(False).alias("asks"), F.lit(float("-inf")).alias("floor"))

    def search(asks: DataFrame) -> DataFrame:
        both = rows.union(asks.select("vec_id", "v", "shard", F.lit(True), "floor"))
        dealt = both.repartition(shards, "shard").sortWithinPartitions("shard", "asks")
        return dealt.mapInArrow(_search_shards(k, width or 0), "query_id long, vec_id long, score long")

    near = stored(search(asked.select("vec_id", "v", home.alias("shard"), F.lit(float("-inf")).alias("floor"))), "near-vectors")
    if shards == 1:
        found = near
    else:
        floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
        far = asked.join(floors, asked.vec_id == floors.query_id, "left").withColumn("home", home)
        far = far.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
        found = near.union(search(far.withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
