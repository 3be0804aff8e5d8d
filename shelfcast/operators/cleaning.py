"""Cleaning of the raw point-of-sale feed.

Order matters and is fixed: parse every column (missing spellings become
null, dates and numbers are parsed leniently), default and clip, drop rows
without a date, SKU or store, remove exact repeats, and only then impute a
missing line value. Removing repeats before imputation means two rows that
differ only in a value that parses to the same thing (``-1`` and ``abc``
quantities both become 0) collapse into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import missing_to_null, parse_number, parse_sale_timestamp
from shelfcast.operators.skew import expand_by_count
from shelfcast.sources.schemas import CLEAN_SALES_COLUMNS

KEY_COLUMNS = ["date", "sku_id", "store_id"]
LINE_KEY = ["receipt_id", "line_no"]
_SPREAD_BY = ["date", "sku_id", "store_id", "promo_id", "receipt_id", "line_no", "ingested_at"]

# Reasons a raw row is removed, in the order they are tested.
REJECT_BAD_DATE = "bad_date"
REJECT_MISSING_SKU = "missing_sku"
REJECT_MISSING_STORE = "missing_store"
REJECT_DUPLICATE = "duplicate"


def _promo_flag(promo_id: Column) -> Column:
    return missing_to_null(promo_id).isNotNull().cast("int")


def typed_sales_lines(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed values, nothing dropped or defaulted.

    Meant for auditing the parser: ``date_text`` keeps the raw text beside
    the parsed ``date``.
    """
    return raw.select(
        F.col("date").alias("date_text"),
        parse_sale_timestamp(F.col("date")).alias("date"),
        parse_number(F.col("quantity")).alias("quantity"),
        parse_number(F.col("unit_price")).alias("unit_price"),
        parse_number(F.col("total_value")).alias("total_value"),
        parse_number(F.col("discount_pct")).alias("discount_pct"),
        _promo_flag(F.col("promo_id")).alias("promo_flag"),
        "receipt_id",
        "line_no",
        "ingested_at",
    )


def _converted_columns() -> list[Column]:
    quantity = parse_number(F.col("quantity"))
    return [
        parse_sale_timestamp(F.col("date")).alias("date"),
        missing_to_null(F.col("sku_id")).alias("sku_id"),
        missing_to_null(F.col("store_id")).alias("store_id"),
        F.greatest(F.lit(0.0), quantity).alias("quantity"),  # null counts for nothing here
        parse_number(F.col("unit_price")).alias("unit_price"),
        parse_number(F.col("total_value")).alias("total_value"),
        F.coalesce(parse_number(F.col("discount_pct")), F.lit(0.0)).alias("discount_pct"),
        missing_to_null(F.col("promo_id")).alias("promo_id"),
        _promo_flag(F.col("promo_id")).alias("promo_flag"),
        F.col("receipt_id"),
        F.col("line_no"),
        F.col("ingested_at"),
    ]


def convert_sales(raw: DataFrame) -> DataFrame:
    """Typed, defaulted and clipped sales rows, before any row is dropped.

    Missing or negative quantities become 0 (returns count no units), a
    missing discount becomes 0, and ``promo_flag`` marks a present promotion.
    """
    return raw.select(*_converted_columns())


def has_keys() -> Column:
    return F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("store_id").isNotNull()


def impute_line_value(df: DataFrame) -> DataFrame:
    """Fill a missing ``total_value`` with quantity x price x (1 - discount%).

    Stays null when the price is missing; a supplied negative value stays.
    """
    computed = F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount_pct") / 100.0)
    return df.withColumn("total_value", F.coalesce(F.col("total_value"), computed))


def equal_lines(converted: DataFrame, *figures: Column) -> DataFrame:
    """One row per set of equal converted lines, lines without a key left out, with ``figures`` of each set.

    Few lines repeat, so equal lines are brought together before they are
    compared: a task then holds the lines of one shuffle partition, not those of
    a whole file split, and of many copies only one. Keys are tested on the
    sets, as a filter on the lines would parse every date a second time.
    """
    sets = converted.repartition(*_SPREAD_BY).groupBy(*CLEAN_SALES_COLUMNS)
    return sets.agg(F.max(has_keys()).alias("_keyed"), *figures).where("_keyed").drop("_keyed")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated sales lines with promotion flags and line values."""
    return impute_line_value(equal_lines(convert_sales(raw))).select(*CLEAN_SALES_COLUMNS)


def sales_rejects(raw: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """The raw rows cleaning removes, each with the reason.

    A row without a date, SKU or store gets ``bad_date``, ``missing_sku`` or
    ``missing_store`` (first that applies). Of each set of remaining rows
    equal after conversion, all but one get ``duplicate``; such rows are
    interchangeable, so the group's raw texts are reported for each copy.
    Rejected rows plus clean lines add up to the raw row count.
    """
    out_cols = ["date", "sku_id", "store_id", "receipt_id", "line_no", "ingested_at", "reason"]
    converted = raw.select(
        *_converted_columns(),
        F.col("date").alias("_date_text"),
        F.col("sku_id").alias("_sku_text"),
        F.col("store_id").alias("_store_text"),
    )
    missing = converted.where(~has_keys()).select(
        F.col("_date_text").alias("date"),
        F.col("_sku_text").alias("sku_id"),
        F.col("_store_text").alias("store_id"),
        "receipt_id",
        "line_no",
        "ingested_at",
        F.when(F.col("date").isNull(), F.lit(REJECT_BAD_DATE))
        .when(F.col("sku_id").isNull(), F.lit(REJECT_MISSING_SKU))
        .otherwise(F.lit(REJECT_MISSING_STORE))
        .alias("reason"),
    )
    groups = (
        equal_lines(
            converted,
            F.count(F.lit(1)).alias("_copies"),
            F.first("_date_text").alias("_date_text"),
            F.first("_sku_text").alias("_sku_text"),
            F.first("_store_text").alias("_store_text"),
        )
        .where(F.col("_copies") > 1)
        .select(
            F.col("_date_text").alias("date"),
            F.col("_sku_text").alias("sku_id"),
            F.col("_store_text").alias("store_id"),
            "receipt_id",
            "line_no",
            "ingested_at",
            F.lit(REJECT_DUPLICATE).alias("reason"),
            (F.col("_copies") - 1).alias("_extra"),
        )
    )
    duplicates = expand_by_count(groups, "_extra", chunk_rows).drop("_extra")
    return missing.unionByName(duplicates).select(*out_cols)


def latest_line_versions(clean: DataFrame) -> DataFrame:
    """One row per receipt line: the version delivered last.

    A correction re-delivers a line with another quantity and value and a
    later ``ingested_at``; the latest wins. ``max_by`` aggregates map-side,
    so a line delivered many times never gathers in one task.
    """
    latest = clean.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct(*CLEAN_SALES_COLUMNS), F.col("ingested_at")).alias("_latest")
    )
    return latest.select(*[F.col("_latest")[c].alias(c) for c in CLEAN_SALES_COLUMNS])


def upsert_lines(stored: DataFrame, arriving: DataFrame, partitions: int) -> DataFrame:
    """Merge arriving clean lines into a stored clean-line table.

    The result holds, per ``(receipt_id, line_no)``, the version with the
    greatest ``ingested_at`` across both inputs. It is spread by that key over
    ``partitions``; each input has a line once, so no key is large.
    """
    both = stored.select(*CLEAN_SALES_COLUMNS).unionByName(arriving.select(*CLEAN_SALES_COLUMNS))
    return latest_line_versions(both.repartition(partitions, *LINE_KEY))
