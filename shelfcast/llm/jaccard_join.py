"""Exact near-duplicate join on word shingles, through token groups.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. No pair is compared unless three ever finer tests let it through:

1. *Similar texts meet.* Each set is cut by hash range into so many parts
   that the differences of two linked sets leave at least one part equal. Texts that share a part are grouped (connected components).
2. *Token-group matrix.* A task takes whole groups of similar texts, splits
   them into small groups and stores the union of tokens of each. A text can
   only link into a group whose union holds enough of the text's own tokens.
3. *Open the group.* Only members of qualifying groups that are not yet known
   to be in the text's component are compared exactly.

Groups too large for a task are dealt in blocks, every pair of blocks to one
task, so no link is lost and no task holds more than two blocks. Links come
out as a spanning forest, never as all pairs of a group.

Sets hold 64-bit hashes; two different shingles count as equal with a chance
of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.prefilter import likely_in
from shelfcast.llm.storage import stored
from shelfcast.llm.word_hashes import mix, shingle_sets, slices, text_bytes

#: Shingles that a task compares at once: about 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000
#: Texts whose token union is stored together.
GROUP_SIZE = 32
#: A text is very common if it takes more than one in so many rows.
MOST_COMMON = 1000


# --- equal parts of linked sets -------------------------------------------


def _missed(size: float, parts: int, least: int, percent: int) -> float:
    """Chance that two linked sets of ``size`` tokens have no equal part of ``least`` tokens or more."""
    differ = 2 * size * (100 - percent) / (100 + percent)
    mean = (size - differ / 2) / parts
    fewer = sum(exp(-mean) * mean**k / factorial(k) for k in range(least))
    return (1 - exp(-differ / parts) * (1 - fewer)) ** parts


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """(largest set size, parts, fewest tokens of a part, empty parts allowed for) of each size class.

    Sets A and B with 100 * |A & B| >= percent * |A | B| differ in at most
    (|A| + |B|) * (100 - percent) / (100 + percent) tokens. With that many
    parts, plus one, plus ``spare``, more than ``spare`` parts are equal. Large
    sets have so many equal parts that those of a few tokens can be passed
    over; the chance to miss a link by that is below 10**-12.
    """
    out, high = [], 4
    while not out or out[-1][0] < largest:
        differ = 2 * high * (100 - percent) // (100 + percent)
        for least in (4, 3, 2):
            parts = next((p for p in range(differ // 2 + 1, 2 * differ) if max(_missed(s, p, least, percent) for s in (high / 1.5, high)) < 1e-12), None)
            if parts:
                out.append((high, parts, least, parts))
                break
        else:
            mean = (differ + 1) * exp(-high / 1.5 / (differ + 1))
            spare = ceil(mean + 4 * sqrt(mean)) if differ else 0
            out.append((high, differ + 1 + spare, 1, spare))
        high = high * 3 // 2
    return out


def part_keys(tokens: np.ndarray, classes: list[tuple[int, int, int, int]], percent: int) -> np.ndarray:
    """One key per part of a set, for its size class and the next if a linked set may be in it.

    ``classes`` must reach up to the largest set that can link with this one.
    Parts with fewer tokens than the class asks for say little and are left
    out, empty ones too unless there are more of them than it allows for.
    """
    size, keys = len(tokens), []
    if size == 0:
        return tokens.view(np.int64)
    salted = mix(tokens + np.uint64(1))
    first = next(k for k, c in enumerate(classes) if size <= c[0])
    for k in range(first, len(classes)):
        if k > first and 100 * size < percent * (classes[k - 1][0] + 1):
            break
        _, parts, least, spare = classes[k]
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        at = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums, filled = np.add.reduceat(salted, at), part[at]
        if parts - len(at) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
            filled, sums = np.append(filled, empty), np.append(sums, np.zeros(len(empty), dtype=np.uint64))
        elif least > 1:
            enough = np.diff(at, append=size) >= least
            filled, sums = filled[enough], sums[enough]
        keys.append(mix(sums ^ mix(filled + np.uint64(k << 32))))
    return np.concatenate(keys).view(np.int64)


def set_hash(tokens: np.ndarray) -> int | None:
    """One number for a whole set; none for the empty set."""
    return int(np.add.reduce(mix(tokens ^ np.uint64(len(tokens)))).view(np.int64)) if len(tokens) else None


def _shingle_rows(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 1 << 12)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for low, high in slices(offsets):
                sizes, sets, keys = [], [], []
                rows = offsets[low : high + 1]
                for tokens in shingle_sets(data[rows[0] : rows[-1]], rows - rows[0], width):
                    largest = 100 * len(tokens) // percent  # of the sets that this one can link with
                    if largest > classes[-1][0]:
                        classes = size_classes(percent, largest)
                    sizes.append(len(tokens))
                    sets.append(set_hash(tokens))
                    keys.append(part_keys(tokens, classes, percent))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[low:high],
                        pa.array(sizes, pa.int64()),
                        pa.array(sets, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                    ],
                    names=["id", "n_shingles", "set_id", "parts"],
                )

    return run


def _join_equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row to the first row with the same key; rows come sorted by key.

    The first and last key of a partition may go on in another one, so those
    rows are also returned with their key.
    """
    last_key, hub, first = None, None, True
    for batch in batches:
        keys, sets = batch.column("key").to_numpy(), batch.column("set_id").to_numpy()
        if len(keys) == 0:
            continue
        new = np.append(True, keys[1:] != keys[:-1])
        new[0] = keys[0] != last_key
        at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        hubs = np.where(at >= 0, sets[at], hub if hub is not None else 0)
        linked = hubs != sets
        a, b, k = [sets[linked]], [hubs[linked]], [np.zeros(linked.sum(), dtype=np.int64)]
        edge = [(keys[0], hubs[0])] * first
        last_key, hub, first = keys[-1], hubs[-1], False
        yield _edges(np.concatenate(a), np.concatenate(b), np.concatenate(k), edge)
    if not first:
        yield _edges(sets[:0], sets[:0], keys[:0], [(last_key, hub)])


def _edges(a: np.ndarray, b: np.ndarray, key: np.ndarray, open_keys: list) -> pa.RecordBatch:
    is_open = np.append(np.zeros(len(a), dtype=bool), np.ones(len(open_keys), dtype=bool))
    ends = np.array([h for _, h in open_keys], dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(a, ends)),
            pa.array(np.append(b, ends)),
            pa.array(np.append(key, np.array([k for k, _ in open_keys], dtype=np.int64)), mask=~is_open),
        ],
        names=["a", "b", "open_key"],
    )


def _sets_that_share_parts(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets with an equal part.

    Ranges over (key, set) deal one very common key to several tasks.
    """
    rows = sets.select(F.explode("parts").alias("key"), "set_id")
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranges = rows.repartitionByRange(tasks, "key", "set_id").sortWithinPartitions("key", "set_id")
    near = stored(ranges.mapInArrow(_join_equal_keys, "a long, b long, open_key long").distinct(), "shared-parts")
    across = near.where("open_key is not null").groupBy("open_key").agg(F.min("a").alias("hub"))
    across = near.join(across, "open_key").select("a", F.col("hub").alias("b"))
    return near.where("open_key is null").select("a", "b").union(across).where("a != b")


# --- token-group matrix ----------------------------------------------------


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, start + count), one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets`` (sorted distinct tokens), by index."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    alive = np.flatnonzero(sizes)
    if len(alive) < 2:
        return []
    _, codes = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True)
    owner = np.repeat(np.arange(len(alive)), sizes[alive])
    # With all other sets as one group: drop a set whose tokens are too rarely shared, until none goes.
    keep = np.ones(len(alive), dtype=bool)
    while True:
        shared = np.bincount(codes)[codes] > 1
        gone = keep & (100 * np.bincount(owner, shared, len(alive)) < percent * sizes[alive])
        if not gone.any():
            break
        keep &= ~gone
        stay = keep[owner]
        codes, owner = codes[stay], owner[stay]
        if len(codes) == 0:
            return []
    # Similar sets share their smallest token, so ordering by it puts them into the same group.
    order = np.flatnonzero(keep)
    begin = np.searchsorted(owner, order)
    order = order[np.lexsort((order, codes[begin]))]
    begin, count = np.searchsorted(owner, order), sizes[alive][order]
    codes = np.unique(codes, return_inverse=True)[1][_ragged(begin, count)]
    n, begin = len(order), np.cumsum(count) - count
    group = np.repeat(np.arange(n) // GROUP_SIZE, count)
    cells = np.unique(codes.astype(np.int64) * (n // GROUP_SIZE + 1) + group)
    row, column = np.divmod(cells, n // GROUP_SIZE + 1)
    row_at = np.searchsorted(row, np.arange(codes.max() + 2))
    component, links, marked = np.arange(n), [], np.zeros(codes.max() + 1, dtype=bool)
    for q in range(n):
        own = codes[begin[q] : begin[q] + count[q]]
        held = np.bincount(column[_ragged(row_at[own], row_at[own + 1] - row_at[own])], minlength=1)
        marked[own] = True
        for g in np.flatnonzero(100 * held >= percent * count[q]).tolist():
            low, high = max(g * GROUP_SIZE, q + 1), min((g + 1) * GROUP_SIZE, n)
            if low >= high or (component[low:high] == component[q]).all():
                continue
            both = np.add.reduceat(marked[codes[begin[low] : begin[high - 1] + count[high - 1]]], begin[low:high] - begin[low], dtype=np.int64)
            for m in np.flatnonzero(100 * both >= percent * (count[q] + count[low:high] - both)).tolist():
                if component[low + m] != component[q]:
                    component[component == component[low + m]] = component[q]
                    links.append((int(alive[order[q]]), int(alive[order[low + m]])))
        marked[own] = False
    return links


def _link_texts(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = table.column("set_id").to_pylist(), []
        for chunk in table.column("text").chunks:
            data, offsets = text_bytes(chunk)
            for low, high in slices(offsets):
                rows = offsets[low : high + 1]
                sets += shingle_sets(data[rows[0] : rows[-1]], rows - rows[0], width)
        # An id that several texts carry also brings in the other texts: they count as empty here.
        sets = [s if set_hash(s) == i else s[:0] for i, s in zip(ids, sets)]
        links = link_sets(sets, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return run


# --- the join ---------------------------------------------------------------


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Find the groups of near-duplicate texts.

    Words are runs without white space, A-Z lower-cased; a text is the set of
    its distinct runs of ``width`` words (all its words if it has fewer). Two
    texts link when their Jaccard similarity is at least ``percent`` / 100.

    Returns one row per input row: (id_col, n_shingles long, component_id):
    the smallest id that links lead to, its own included. Null, empty and
    all-space texts have no shingles and link with nothing. Repeated rows
    stay and are in one component. Rows with a null id keep it; the
    component of their text is then named by its other rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(docs.mapInArrow(_shingle_rows(width, percent), f"id {kind}, n_shingles long, set_id long, parts array<long>"), "shingle-parts")

    filled = rows.where("set_id is not null")
    sets = filled.groupBy("set_id").agg(F.min("id").alias("first_id"), F.max("n_shingles").alias("n"), F.count("*").alias("copies"))
    owners = filled.groupBy("set_id").agg(F.min_by("parts", "id").alias("parts")).where("parts is not null")
    groups = connected_components(_sets_that_share_parts(owners)).withColumnsRenamed({"node": "set_id", "component": "similar"})
    groups = stored(groups.join(sets.drop("copies"), "set_id"), "similar-texts")

    weight = groups.groupBy("similar").agg(F.sum("n").alias("weight"))
    weight = weight.withColumn("blocks", F.ceil(F.col("weight") / BLOCK_SHINGLES))
    total = weight.where("blocks = 1").agg(F.sum("weight")).first()[0] or 0
    bins = 1 + 2 * total // BLOCK_SHINGLES + min(total // 50_000, spark.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    tasks = (
        groups.join(weight, "similar")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        .where("blocks = 1 or other != block")
        .select(
            "set_id",
            "first_id",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("similar"), F.lit(bins))).otherwise(F.col("similar")).alias("task"),
            F.least("block", "other").alias("low"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("block", "other")).alias("high"),
        )
    )
    likely = likely_in(docs, docs["id"], groups, groups["first_id"])
    texts = likely.join(tasks, likely["id"] == tasks["first_id"]).select("task", "low", "high", "set_id", "text")
    links = texts.groupBy("task", "low", "high").applyInArrow(_link_texts(width, percent), "a long, b long")

    linked = connected_components(links)
    named = linked.withColumnRenamed("node", "set_id").join(sets, "set_id")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(names, "component").select("set_id", "component_id")
    classes = sets.join(linked, "set_id", "left").select("set_id", "copies", F.coalesce("component_id", "first_id").alias("component_id"))
    return _name_rows(rows.select("id", "n_shingles", "set_id"), stored(classes, "text-classes")).withColumnRenamed("id", id_col)


def _name_rows(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Give each row the component of its text; rows without shingles keep their own id.

    Rows of a text with very many copies are not brought together for it: there
    are at most ``MOST_COMMON`` such texts, so they are sent to all tasks.
    """
    least = rows.count() / MOST_COMMON
    named = F.coalesce("component_id", "id").alias("component_id")
    common = F.broadcast(classes.where(F.col("copies") >= least))
    parts = (
        rows.where("set_id is null").withColumn("component_id", F.col("id")),
        rows.join(common, "set_id"),
        rows.join(common, "set_id", "left_anti").join(classes.where(F.col("copies") < least), "set_id"),
    )
    first, *others = (part.select("id", "n_shingles", named) for part in parts)
    return reduce(DataFrame.unionAll, others, first)
