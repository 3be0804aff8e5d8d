"""Weekly demand and inventory risk per SKU and store.

The panel covers the pairs of SKU and store that sell or hold stock, not all
SKUs in all stores. Sales and stock are each summed per pair before they meet,
so a SKU with a large share of all sales costs one row per pair, week and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import add_weeks, week_start
from shelfcast.operators import risk
from shelfcast.operators.forecast import HORIZON
from shelfcast.operators.panel import SEASON, calendar_bounds, fill_weeks

PAIR = ["sku_id", "store_id"]
_STOCK = ["stock_on_hand", "reorder_point", "safety_stock"]


def weekly_store_sales(clean: DataFrame) -> DataFrame:
    """Units and revenue per SKU, store and Monday-starting week with a clean line."""
    return clean.groupBy(*PAIR, week_start(F.col("date")).alias("week")).agg(
        F.sum("quantity").alias("units_sold"), F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("revenue")
    )


def sku_store_week_panel(weekly: DataFrame, inventory: DataFrame, sku_master: DataFrame) -> DataFrame:
    """One row per pair and calendar week, zero without sales.

    A pair is any SKU of the master with a store where it was sold or is
    stocked; stores need not be listed anywhere. ``weekly`` comes from
    :func:`weekly_store_sales`. A pair's sales are gathered in one row, which is
    bounded by the calendar, and laid out without shuffling the dense rows.
    """
    sale = F.struct("units_sold", "revenue")
    sold = weekly.select(*PAIR, F.struct("week", sale.alias("sale")).alias("entry"))
    stocked = inventory.select(*PAIR).distinct().withColumn("entry", F.lit(None).cast(sold.schema["entry"].dataType))
    pairs = sold.unionByName(stocked).groupBy(*PAIR).agg(F.collect_list("entry").alias("entries"))
    known = pairs.join(sku_master.select("sku_id"), "sku_id", "left_semi")
    return fill_weeks(known, "entries", calendar_bounds(weekly)).select(
        *PAIR, "week", *[F.coalesce(F.col("sale")[c], F.lit(0.0)).alias(c) for c in ("units_sold", "revenue")]
    )


def store_positions(
    weekly: DataFrame, inventory: DataFrame, sku_master: DataFrame, lead_time_weeks: int = risk.LEAD_TIME_WEEKS, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Stock and seasonal-naive demand per pair of SKU and store.

    A week's forecast is the pair's demand one season earlier. Sales and stock
    rows are added up in a single aggregate, so they need no join.
    """
    last = calendar_bounds(weekly)["last"]

    def sold_ahead(steps: int) -> Column:
        ahead = F.datediff(F.col("week"), add_weeks(last, -season)) / 7
        return F.when(ahead.between(1, steps), F.col("units_sold")).otherwise(0.0)

    nothing = F.lit(0.0)
    sales = weekly.select(*PAIR, *[nothing.alias(c) for c in _STOCK], sold_ahead(lead_time_weeks).alias("forecast_lead_time"), sold_ahead(horizon).alias("forecast_8w"))
    stock = inventory.select(*PAIR, *_STOCK, nothing.alias("forecast_lead_time"), nothing.alias("forecast_8w"))
    figures = [*_STOCK, "forecast_lead_time", "forecast_8w"]
    summed = sales.unionByName(stock).groupBy(*PAIR).agg(*[F.coalesce(F.sum(c), nothing).alias(c) for c in figures])
    prices = [F.coalesce(c, nothing).alias(c) for c in ("unit_price", "cost_price")]
    return summed.join(sku_master.select("sku_id", "sku_name", "category", *prices), "sku_id")


def score_stores(positions: DataFrame) -> DataFrame:
    """Risk rows per pair, by the same rules as for a whole SKU."""
    scored = risk.score_positions(positions, keys=["store_id"])
    return scored.select(*PAIR, *[c for c in risk.RISK_COLUMNS if c != "sku_id"])


def store_risk_order() -> list[Column]:
    return [*risk.risk_order(), F.col("store_id").asc()]


#: Sale weeks that show a product's rhythm in a store.
LEAST_SALE_WEEKS = 10
DISCONTINUED, EMPTY_SHELF, UNSOLD_STOCK = "discontinued", "empty shelf", "unsold stock"


def silent_products(weekly: DataFrame, inventory: DataFrame, sku_master: DataFrame, least_sale_weeks: int = LEAST_SALE_WEEKS) -> DataFrame:
    """Pairs of SKU and store that have not sold for longer than ever between two sales.

    ``missed_units`` is what the pair's mean demand would have sold since. The
    product counts as discontinued if no other store has sold it later.
    """
    sold = weekly.where("units_sold > 0").join(sku_master.select("sku_id"), "sku_id", "left_semi")
    gap = F.datediff("week", F.lag("week").over(Window.partitionBy(*PAIR).orderBy("week"))) / 7 - 1
    pairs = sold.withColumn("gap", gap).groupBy(*PAIR).agg(
        F.min("week").alias("first_sale_week"),
        F.max("week").alias("last_sale_week"),
        F.count("*").alias("sale_weeks"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.sum("units_sold").alias("units"),
    )
    later = F.rank().over(Window.partitionBy("sku_id").orderBy(F.col("last_sale_week").desc())) - 1
    silent = F.datediff(calendar_bounds(weekly)["last"], "last_sale_week") / 7
    pairs = pairs.withColumns({"other_stores": later.cast("long"), "silent_weeks": silent.cast("int")})
    pairs = pairs.where((F.col("sale_weeks") >= least_sale_weeks) & (F.col("silent_weeks") > F.col("longest_gap")))
    stock = inventory.groupBy(*PAIR).agg(F.sum("stock_on_hand").alias("stock_on_hand"))
    weeks = F.datediff("last_sale_week", "first_sale_week") / 7 + 1
    status = F.when(F.col("other_stores") == 0, DISCONTINUED).when(F.col("stock_on_hand") <= 0, EMPTY_SHELF).otherwise(UNSOLD_STOCK)
    return pairs.join(stock, PAIR, "left").withColumn("stock_on_hand", F.coalesce("stock_on_hand", F.lit(0.0))).select(
        *PAIR, "last_sale_week", "silent_weeks", "longest_gap", (F.col("silent_weeks") * F.col("units") / weeks).alias("missed_units"), "stock_on_hand", "other_stores", status.alias("status")
    )
