"""Distributed dictionary encoding.

Codes are 0-based positions of the distinct values of a column in binary
string order. A global ``row_number()`` would sort every value in one
task; instead the values are range-partitioned, numbered inside each
partition, and shifted by the row counts of the partitions before them.
Only one row per partition travels to compute those offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_codes(values: DataFrame, group_col: str, value_col: str, code_col: str = "code") -> DataFrame:
    """Number the distinct ``value_col`` values within each ``group_col``.

    ``values`` must hold distinct, non-null ``(group, value)`` pairs. The
    result adds ``code_col`` (int, from 0, in binary order of the value).
    """
    ranged = values.repartitionByRange(F.col(group_col), F.col(value_col)).withColumn("_part", F.spark_partition_id())
    # Pin the range partitioning: the partition ids are used twice below.
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy("_part", group_col).orderBy(value_col)
    numbered = ranged.withColumn("_pos", F.row_number().over(within) - 1)
    sizes = ranged.groupBy("_part", group_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", group_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (partition, group): bounded by partitions x groups.
    return (
        numbered.join(F.broadcast(offsets), ["_part", group_col])
        .withColumn(code_col, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )
