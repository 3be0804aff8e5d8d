"""Stockout and overstock risk per SKU from a forecast and store stock.

All steps aggregate before they join: the forecast and the per-store
snapshot are each reduced to one row per SKU, then left-joined to the SKU
master, so the joins never see more than one row per key per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import add_weeks

LEAD_TIME_WEEKS = 2
OVERSTOCK_MULTIPLIER = 1.5

# Action and risk-level labels.
REORDER_NOW = "Reorder now"
MARKDOWN_CLEAR = "Markdown / clear"
WATCH_VOLATILE = "Watch / volatile"
HEALTHY = "Healthy"
ACTIONS = (REORDER_NOW, MARKDOWN_CLEAR, WATCH_VOLATILE, HEALTHY)
HIGH, MEDIUM, LOW = "High", "Medium", "Low"

RISK_COLUMNS = [
    "sku_id", "sku_name", "category", "unit_price", "cost_price",
    "stock_on_hand", "reorder_point", "safety_stock",
    "forecast_lead_time", "forecast_8w",
    "stockout_gap", "overstock_units", "coverage_weeks",
    "action", "risk_level", "sales_at_risk", "locked_capital", "reorder_qty",
]


def lead_time_demand(forecast: DataFrame, lead_time_weeks: int = LEAD_TIME_WEEKS) -> DataFrame:
    """Per SKU: forecast over the lead time, and over the whole horizon.

    The lead-time window ends ``lead_time_weeks - 1`` weeks after the
    earliest forecast week of all SKUs (a scalar subquery).
    """
    first = forecast.select(F.min("week")).scalar()
    cutoff = add_weeks(first, lead_time_weeks - 1)
    return forecast.groupBy("sku_id").agg(
        F.coalesce(F.sum(F.when(F.col("week") <= cutoff, F.col("forecast_units"))), F.lit(0.0)).alias(
            "forecast_lead_time"
        ),
        F.sum("forecast_units").alias("forecast_8w"),
    )


def inventory_rollup(inventory: DataFrame) -> DataFrame:
    """Sum the per-store snapshot to one stock position per SKU id.

    Nulls are skipped (all-null sums to 0), negative counts and repeated rows
    count as they are; ``store_rows`` counts the rows.
    """
    return inventory.groupBy("sku_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("stock_on_hand", "reorder_point", "safety_stock")],
        F.count(F.lit(1)).alias("store_rows"),
    )


def inventory_position(sku_master: DataFrame, inventory: DataFrame, forecast: DataFrame, lead_time_weeks: int = LEAD_TIME_WEEKS) -> DataFrame:
    """Each master SKU with its summed stock and forecast demand.

    Missing stock or forecast is 0; a missing price is 0 (no exposure);
    names and categories stay as they are.
    """
    stock = inventory_rollup(inventory).drop("store_rows")
    demand = lead_time_demand(forecast, lead_time_weeks)
    zero = F.lit(0.0)
    return (
        sku_master.select("sku_id", "sku_name", "category", "unit_price", "cost_price")
        .join(stock, "sku_id", "left")
        .join(demand, "sku_id", "left")
        .select(
            "sku_id",
            "sku_name",
            "category",
            *[F.coalesce(F.col(c), zero).alias(c) for c in (
                "unit_price", "cost_price", "stock_on_hand", "reorder_point", "safety_stock",
                "forecast_lead_time", "forecast_8w",
            )],
        )
    )


def score_positions(position: DataFrame, multiplier: float | Column = OVERSTOCK_MULTIPLIER, keys: list[str] | None = None) -> DataFrame:
    """Gaps, action, risk level, money at risk and reorder quantity.

    ``multiplier`` may be a column of ``position``; ``keys`` names further
    columns of it to keep, in front.

    * ``stockout_gap = stock - (lead-time demand + safety stock)``; stockout
      when negative;
    * ``overstock_units = stock - multiplier x horizon demand``; overstock
      when positive and ``coverage_weeks`` (stock / horizon demand, +inf
      without demand) exceeds the multiplier;
    * both -> Watch / volatile (High); one -> Reorder now or Markdown / clear
      (Medium); neither -> Healthy (Low);
    * reorder quantity rounds half to even (2.5 -> 2).
    """
    stock, f8 = F.col("stock_on_hand"), F.col("forecast_8w")
    gap = stock - (F.col("forecast_lead_time") + F.col("safety_stock"))
    factor = multiplier if isinstance(multiplier, Column) else F.lit(multiplier)
    over = stock - factor * f8
    coverage = F.when(f8 > 0, stock / f8).otherwise(F.lit(float("inf")))
    scored = position.withColumns({"stockout_gap": gap, "overstock_units": over, "coverage_weeks": coverage})
    stockout = F.col("stockout_gap") < 0
    overstock = (F.col("overstock_units") > 0) & (F.col("coverage_weeks") > factor)
    action = (
        F.when(stockout & overstock, F.lit(WATCH_VOLATILE))
        .when(stockout, F.lit(REORDER_NOW))
        .when(overstock, F.lit(MARKDOWN_CLEAR))
        .otherwise(F.lit(HEALTHY))
    )
    level = F.when(F.col("action") == WATCH_VOLATILE, F.lit(HIGH)).when(F.col("action") == HEALTHY, F.lit(LOW)).otherwise(F.lit(MEDIUM))
    shortfall = F.greatest(-F.col("stockout_gap"), F.lit(0.0))
    return (
        scored.withColumn("action", action)
        .withColumn("risk_level", level)
        .withColumns(
            {
                "sales_at_risk": shortfall * F.col("unit_price"),
                "locked_capital": F.greatest(F.col("overstock_units"), F.lit(0.0)) * F.col("cost_price"),
                "reorder_qty": F.bround(shortfall, 0).cast("long"),
            }
        )
        .select(*(keys or []), *RISK_COLUMNS)
    )


def risk_order(severity: bool = False) -> list[Column]:
    """Ranking of risk rows.

    By default levels sort as text (High, Low, Medium), as planners see them
    on the dashboard; ``severity=True`` sorts High, Medium, Low. Then money at
    risk and locked capital descending, and the SKU id as a tiebreak.
    """
    first = (
        F.when(F.col("risk_level") == HIGH, 0).when(F.col("risk_level") == MEDIUM, 1).otherwise(2)
        if severity
        else F.col("risk_level").asc()
    )
    return [first, F.col("sales_at_risk").desc(), F.col("locked_capital").desc(), F.col("sku_id").asc()]


def score_risk(
    forecast: DataFrame,
    inventory: DataFrame,
    sku_master: DataFrame,
    lead_time_weeks: int = LEAD_TIME_WEEKS,
    overstock_multiplier: float = OVERSTOCK_MULTIPLIER,
) -> DataFrame:
    """Risk rows for every master SKU (unordered; see :func:`risk_order`)."""
    position = inventory_position(sku_master, inventory, forecast, lead_time_weeks)
    return score_positions(position, overstock_multiplier)


def lead_time_demands(forecast: DataFrame, lead_times: list[int]) -> DataFrame:
    """Per SKU: the forecast over each lead time, as an array in the order given."""
    first = forecast.select(F.min("week")).scalar()
    within = [F.coalesce(F.sum(F.when(F.col("week") <= add_weeks(first, n - 1), F.col("forecast_units"))), F.lit(0.0)) for n in lead_times]
    return forecast.groupBy("sku_id").agg(F.array(*within).alias("lead_time_demands"))
