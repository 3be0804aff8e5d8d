"""Readers for the raw sources, with declared schemas and early validation.

Every reader resolves columns by name against its declared schema, fails
with :class:`MissingColumnsError` before reading rows when a required
column is absent, and returns exactly the declared columns. Parquet is the
default format; CSV with a header row is also accepted, in which case every
field is read as text and converted leniently (bad values become null).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources import csv_files, schemas


class MissingColumnsError(ValueError):
    """A source lacks columns the jobs need."""


class DuplicateKeyError(ValueError):
    """A dimension repeats a key that must be unique."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Conventional location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def source_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names stored in a source (footer or header only, no row scan)."""
    return csv_files.header(spark, path)[0] if fmt == "csv" else list(spark.read.format(fmt).load(path).columns)


def check_columns(name: str, present: list[str], required: list[str]) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing required column(s) {missing}")


def _lenient_cast(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.try_to_date(col, F.lit("yyyy-MM-dd")), F.try_cast(col, dtype))
    return F.try_cast(col, dtype)


def read_declared(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    required: list[str] | None = None,
) -> DataFrame:
    """Read ``path`` as table ``name`` with its declared schema.

    Optional declared columns that the source lacks come back as typed nulls.
    """
    declared: T.StructType = schemas.DECLARED[name]
    present = source_columns(spark, path, fmt)
    check_columns(name, present, schemas.REQUIRED[name] if required is None else required)
    if fmt == "parquet":
        stored = T.StructType([f for f in declared.fields if f.name in present])
        raw = spark.read.schema(stored).parquet(path)
        cols = [
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
        return raw.select(*cols)
    raw = spark.read.options(**csv_files.header(spark, path)[1]).csv(path).toDF(*present)
    cols = [
        (_lenient_cast(F.col(f.name), f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    return raw.select(*cols)


def read_sales_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw sales feed, every business column as text.

    An export of the eight business columns alone will do; receipt numbers and
    arrival times are then null.
    """
    return read_declared(spark, path, "sales_transactions", fmt)


def read_sku_master(spark: SparkSession, path: str, fmt: str = "parquet", check_unique: bool = True) -> DataFrame:
    """SKU master; rejects a master that repeats a ``sku_id``.

    The uniqueness check is one distributed aggregation over the master.
    """
    sku = read_declared(spark, path, "sku_master", fmt)
    if check_unique:
        assert_unique(sku, ["sku_id"], "sku_master")
    return sku


def assert_unique(df: DataFrame, keys: list[str], name: str) -> None:
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        example = repeated.select(*keys).first()
        raise DuplicateKeyError(f"{name}: key {keys} repeats, e.g. {example.asDict()}")


def read_store_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, "store_master", fmt)


def read_promotions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Promotion calendar with typed dates and a ``valid_window`` mark.

    ``valid_window`` is true when the promotion ends on or after its start,
    null when either date is missing. Promotions feed no demand figure.
    """
    promos = read_declared(spark, path, "promotions", fmt)
    return promos.withColumn("valid_window", F.col("end_date") >= F.col("start_date"))


def read_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, "inventory_snapshot", fmt)


def read_score_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, "score_requests", fmt)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.DECLARED[name])


def source_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return False
        raise
    return True


def read_flags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Planner labels, or ``None`` when the optional source does not exist."""
    if not source_exists(spark, path, fmt):
        return None
    return read_declared(spark, path, "sku_inventory_flags", fmt)


def read_flags_or_empty(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Planner labels; an absent source gives an empty typed table."""
    flags = read_flags(spark, path, fmt)
    return empty_table(spark, "sku_inventory_flags") if flags is None else flags
