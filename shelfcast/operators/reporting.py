"""Monthly sales figures for management."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_sales(clean: DataFrame, sku_master: DataFrame, store_master: DataFrame) -> DataFrame:
    """Lines, units, revenue and receipts per month, category and city, with all subtotals.

    ``all_categories`` and ``all_cities`` mark what a row sums over; a null
    category or city without that mark is one that the masters do not know.
    Lines are summed per receipt first, which leaves little to copy for the
    subtotals. ``revenue_ratio`` compares with the same month a year earlier.
    """
    placed = clean.join(sku_master.select("sku_id", "category"), "sku_id", "left").join(store_master.select("store_id", "city"), "store_id", "left")
    month = F.trunc(F.col("date").cast("date"), "month").alias("month")
    receipts = placed.groupBy(month, "category", "city", "receipt_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("total_value").alias("revenue")
    )
    sets = [["month", "category", "city"], ["month", "category"], ["month", "city"], ["month"]]
    totals = receipts.groupingSets(sets, "month", "category", "city").agg(
        (F.grouping("category") == 1).alias("all_categories"),
        (F.grouping("city") == 1).alias("all_cities"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("receipt_id").alias("receipts"),
    )
    months = 12 * F.year("month") + F.month("month")
    year_ago = Window.partitionBy("all_categories", "category", "all_cities", "city").orderBy(months).rangeBetween(-12, -12)
    before = F.max("revenue").over(year_ago)
    return totals.select(
        "month", "all_categories", "category", "all_cities", "city", "lines", "units", "revenue", "receipts",
        F.when(before > 0, F.col("revenue") / F.when(before > 0, before)).alias("revenue_ratio"),
    )
