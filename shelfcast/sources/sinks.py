"""Writers for result tables and one-row summaries, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.sources.csv_files import write_csv


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as a table; CSV files have a header and are read back by ``csv_files.read_csv``."""
    if fmt == "csv" and not partition_by:
        return write_csv(df, path, mode)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(
    spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> DataFrame:
    """Materialise ``df`` at ``path`` and return a frame reading it back.

    Reading the written table both cuts the lineage and makes later steps
    survive the loss of the executors that computed it.
    """
    write_table(df, path, mode=mode, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def write_json_record(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row summary as a JSON record (a single small file)."""
    df.coalesce(1).write.mode(mode).json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
