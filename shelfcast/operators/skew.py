"""Skew-safe building blocks.

Any key may hold a large share of the rows (one hot SKU, one group of
repeated lines). These helpers keep such a key from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def expand_by_count(df: DataFrame, count_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Emit ``count_col`` copies of every row, spread over many tasks.

    A row asking for a huge number of copies is first cut into chunks of at
    most ``chunk_rows``; the chunk rows are redistributed before each chunk
    is expanded, so no single task emits more than ``chunk_rows`` copies of
    one input row. Rows with a count of 0 or less emit nothing.
    """
    n = F.col(count_col)
    chunked = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / chunk_rows).cast("int") - 1)))
        .withColumn("_rows", F.least(F.lit(chunk_rows), n - F.col("_chunk") * chunk_rows))
    )
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).drop(
        "_chunk", "_rows", "_copy"
    )


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys holding at least ``min_rows`` rows, with their row count.

    At most ``total_rows / min_rows`` keys qualify, so the result has a
    proven size bound and may be broadcast.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows")).where(F.col("_key_rows") >= min_rows)


def replicated_left_join(big: DataFrame, small: DataFrame, key: str, salt_source: str, salts: int = 16) -> DataFrame:
    """Left join to a ``small`` table, unique on ``key``, when few keys hold most rows.

    Every key of ``big`` is spread over ``salts`` buckets by a hash of
    ``salt_source``, and ``small`` is repeated once per bucket.
    """
    spread = big.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return spread.join(copies, [key, "_salt"], "left").drop("_salt")


def salted_left_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_source: str,
    min_hot_rows: int = 100_000,
    salts: int = 64,
) -> DataFrame:
    """Left join ``big`` to ``small`` (unique on ``key``) without a hot task.

    Rows of ``big`` whose key is hot (``min_hot_rows`` rows or more) are
    spread over ``salts`` buckets by a hash of ``salt_source``; the matching
    ``small`` row is replicated to every bucket. Rows without a key match
    nothing and are spread the same way. Only hot keys are
    replicated, and the hot-key table is bounded by
    ``rows(big) / min_hot_rows``, so it is broadcast.
    """
    hot = F.broadcast(hot_keys(big, key, min_hot_rows).select(key, F.lit(True).alias("_hot")))
    big_salted = (
        big.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
        )
        .drop("_hot")
    )
    small_salted = (
        small.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return big_salted.join(small_salted, [key, "_salt"], "left").drop("_salt")
