"""Small hand-built tables for worked examples."""

from __future__ import annotations

import datetime as dt

from shelfcast.sources import schemas


def sales_rows(spark, rows):
    """Raw feed rows: (date, sku, store, qty, price, value, disc, promo, receipt, line, ingested)."""
    return spark.createDataFrame(rows, schemas.SALES_TEXT)


def sku_rows(spark, ids, category="Food", unit_price=10.0, cost_price=6.0):
    return spark.createDataFrame(
        [(i, f"name {i}", category, "Sub", "Brand", unit_price, cost_price) for i in ids], schemas.SKU_MASTER
    )


def ts(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
