"""Declared schemas of the raw inputs and the tables the jobs write.

Readers resolve columns by name against these schemas, so a reordered or
widened source file still loads, and a missing required column fails the
job before any row is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw point-of-sale feed: the eight business columns arrive as text.
SALES_TEXT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("total_value", T.StringType()),
        T.StructField("discount_pct", T.StringType()),
        T.StructField("promo_id", T.StringType()),
        T.StructField("receipt_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SKU_MASTER = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("cost_price", T.DoubleType()),
    ]
)

STORE_MASTER = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("opening_date", T.DateType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("promo_id", T.StringType()),
        T.StructField("promo_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("promo_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("target_value", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("stock_on_hand", T.DoubleType()),
        T.StructField("reorder_point", T.DoubleType()),
        T.StructField("safety_stock", T.DoubleType()),
    ]
)

FLAGS = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("flag", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("sku_id", T.StringType()),
    ]
)

# The columns of the feed that its plain export has.
SALES_EXPORT_COLUMNS = [f.name for f in SALES_TEXT.fields[:8]]

# Columns a source must carry for the jobs to run; the rest are optional.
REQUIRED = {
    "sales_transactions": SALES_EXPORT_COLUMNS,
    "sku_master": ["sku_id", "sku_name", "category", "subcategory", "brand", "unit_price", "cost_price"],
    "store_master": ["store_id", "store_name", "city", "store_type", "opening_date"],
    "promotions": [f.name for f in PROMOTIONS.fields],
    "inventory_snapshot": ["sku_id", "stock_on_hand", "reorder_point", "safety_stock"],
    "sku_inventory_flags": ["sku_id", "flag"],
    "score_requests": ["request_id", "requested_at", "sku_id"],
}

DECLARED = {
    "sales_transactions": SALES_TEXT,
    "sku_master": SKU_MASTER,
    "store_master": STORE_MASTER,
    "promotions": PROMOTIONS,
    "inventory_snapshot": INVENTORY,
    "sku_inventory_flags": FLAGS,
    "score_requests": SCORE_REQUESTS,
}

# Typed clean sales line, the output of cleaning.
CLEAN_SALES = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("promo_id", T.StringType()),
        T.StructField("promo_flag", T.IntegerType()),
        T.StructField("receipt_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CLEAN_SALES_COLUMNS = [f.name for f in CLEAN_SALES.fields]

# Results that planners and services read back.
RISK = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in ("sku_id", "sku_name", "category")],
        *[
            T.StructField(c, T.DoubleType())
            for c in (
                "unit_price", "cost_price", "stock_on_hand", "reorder_point", "safety_stock",
                "forecast_lead_time", "forecast_8w", "stockout_gap", "overstock_units", "coverage_weeks",
            )
        ],
        *[T.StructField(c, T.StringType()) for c in ("action", "risk_level")],
        *[T.StructField(c, T.DoubleType()) for c in ("sales_at_risk", "locked_capital")],
        T.StructField("reorder_qty", T.LongType()),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("forecast_units", T.DoubleType()),
    ]
)

BASELINE_BACKTEST = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("horizon_weeks", T.IntegerType()),
        T.StructField("rows_tested", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in ("actual_units", "abs_error", "baseline_wape")],
    ]
)

# The model's 23 inputs, in the order the model sees them.
FEATURES = [
    "lag_1", "lag_2", "lag_4", "lag_13", "lag_26", "lag_52",
    "roll_mean_4", "roll_std_4", "roll_mean_13", "roll_std_13",
    "roll_mean_52", "roll_std_52", "week_num", "month", "year", "t",
    "unit_price", "cost_price", "promo_rate",
    "category_code", "subcategory_code", "brand_code", "sku_id_code",
]

CODED_COLUMNS = ["category", "subcategory", "brand", "sku_id"]

FORECAST_ENTRY = T.StructType(
    [T.StructField("week", T.StringType()), T.StructField("forecast_units", T.DoubleType())]
)
