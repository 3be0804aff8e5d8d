"""Tables in the shared folder that cut long lineages, and schemas of results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from shelfcast.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table read back carries no constraints of the
    old plan, which grow with every round of a loop.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with more columns after its own, given as name and type."""
    schema = StructType(list(df.schema.fields))
    for name, kind in columns.items():
        schema.add(name, DataType.fromDDL(kind))
    return schema
