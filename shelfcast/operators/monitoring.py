"""Feed monitoring: late arrivals, unknown SKUs and cheap approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start

VERY_LATE_DAYS = 14
# Relative standard deviation of the distinct-count sketches (well inside 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10000


def late_sales_by_week(clean: DataFrame, very_late_days: int = VERY_LATE_DAYS) -> DataFrame:
    """How late lines reach the feed, per sale week.

    A line is late when it arrives at or after the end of its sale week
    (the following Monday, midnight); very late when ``very_late_days``
    after that. ``max_delay_days`` is the largest whole-day delay of a late
    line, 0 when none is late.
    """
    week = week_start(F.col("date"))
    week_end = F.date_add(week, 7).cast("timestamp_ntz")
    late = F.col("ingested_at") >= week_end
    very_late = F.col("ingested_at") >= F.date_add(week, 7 + very_late_days).cast("timestamp_ntz")
    delay_days = F.expr("timestampdiff(DAY, _week_end, ingested_at)")
    return (
        clean.withColumn("week", week)
        .withColumn("_week_end", week_end)
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.count_if(very_late).alias("very_late_lines"),
            F.coalesce(F.max(F.when(late, delay_days)), F.lit(0)).cast("int").alias("max_delay_days"),
        )
    )


def unknown_sku_sales(clean: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Clean sales whose SKU id matches no master id exactly.

    Lines are summed per SKU id first (map-side), and only the per-id totals
    are anti-joined to the master.
    """
    per_id = clean.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("revenue"),
        F.to_date(F.min("date")).alias("first_date"),
        F.to_date(F.max("date")).alias("last_date"),
    )
    return per_id.join(sku_master.select("sku_id"), "sku_id", "left_anti")


def approx_quality_counts(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact clean row count with HyperLogLog++ distinct SKU and store counts."""
    return clean.agg(
        F.count(F.lit(1)).alias("sales_rows_after_cleaning"),
        F.approx_count_distinct("sku_id", rsd).alias("approx_unique_skus"),
        F.approx_count_distinct("store_id", rsd).alias("approx_unique_stores"),
    )


def approx_weekly_active_skus(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sale week: exact line count and approximate distinct SKUs sold."""
    return clean.groupBy(week_start(F.col("date")).alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sku_id", rsd).alias("approx_active_skus"),
    )


def approx_category_demand_quantiles(panel: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile weekly SKU demand per category.

    Quantile sketches merge map-side, so a category holding most rows still
    ships one sketch per task.
    """
    q = F.percentile_approx("units_sold", [0.5, 0.9, 0.99], accuracy)
    return (
        panel.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def sku_week_matrix(dense_panel: DataFrame, weeks: list) -> DataFrame:
    """Demand as a wide table: one row per SKU, one column per week.

    ``weeks`` are the calendar weeks (a few hundred at most), passed in so
    the pivot needs no extra pass to discover them.
    """
    labels = [w.isoformat() for w in weeks]
    return (
        dense_panel.select("sku_id", F.date_format("week", "yyyy-MM-dd").alias("_w"), "units_sold")
        .groupBy("sku_id")
        .pivot("_w", labels)
        .agg(F.first("units_sold"))
    )
