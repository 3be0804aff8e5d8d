"""Moving surplus stock between stores before anything is bought.

Per SKU, the units that stores need and those that others can spare are each
lined up, and the first unit spared covers the first unit needed. Store rows
only mark where they begin on that line, so one sort per SKU matches them;
needs and spares are never joined pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _marks(store_risk: DataFrame, units: Column, side: str) -> DataFrame:
    """Where each store's units begin on the SKU's line, largest first, and where they end (no store)."""
    line = Window.partitionBy("sku_id").orderBy(F.col("units").desc(), "store_id")
    rows = store_risk.withColumn("units", units.cast("long")).where("units > 0")
    end = F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0))
    begin = F.struct((F.col("end") - F.col("units")).alias("at"), F.struct("store_id").alias(side))
    nobody = F.struct(F.col("end").alias("at"), F.struct(F.lit(None).cast("string").alias("store_id")).alias(side))
    return rows.withColumn("end", end).select("sku_id", F.inline(F.array(begin, nobody)))


def replenishment_plan(store_risk: DataFrame) -> DataFrame:
    """Which store gets how many units from where; a null ``from_store_id`` is the supplier.

    ``store_risk`` has a row per SKU and store, from
    :func:`shelfcast.operators.stores.score_stores`. A store can spare what
    exceeds both its lead-time need and its overstock limit, in whole units.
    """
    spare = F.floor(F.least("stockout_gap", "overstock_units"))
    needs, spares = _marks(store_risk, F.col("reorder_qty"), "to"), _marks(store_risk, spare, "from")
    # Where one store's units end, the next one's begin: it is greater than nobody.
    marks = needs.unionByName(spares, allowMissingColumns=True).groupBy("sku_id", "at").agg(F.max("to").alias("to"), F.max("from").alias("from"))
    line = Window.partitionBy("sku_id").orderBy("at")
    moves = marks.select(
        "sku_id",
        F.last("from", ignorenulls=True).over(line)["store_id"].alias("from_store_id"),
        F.last("to", ignorenulls=True).over(line)["store_id"].alias("to_store_id"),
        (F.lead("at").over(line) - F.col("at")).alias("units"),
    ).where("to_store_id is not null and units > 0")
    costs = store_risk.select("sku_id", "cost_price").groupBy("sku_id").agg(F.max("cost_price").alias("cost_price"))
    return moves.join(costs, "sku_id").select("sku_id", "from_store_id", "to_store_id", "units", (F.col("units") * F.col("cost_price")).alias("cost_value"))
