"""shelfcast: retail demand forecasting and inventory-risk planning on Spark.

The package turns a raw point-of-sale feed plus SKU, store, promotion and
inventory tables into a dense SKU x week demand panel, backtests and
forecasts demand (seasonal naive, moving average, or a global MLlib
gradient-boosted tree model), scores stockout and overstock risk per SKU,
and answers the planning questions built on those tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
