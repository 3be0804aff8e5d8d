"""From clean sales lines to the SKU x week demand panel and its features.

Shape of the computation:

* clean lines -> one row per (SKU, Monday week): a hash aggregate whose
  partial step runs map-side, so a hot SKU is pre-summed per task;
* the calendar runs from the first to the last week with a sale; its bounds
  are one scalar subquery, never collected to the driver;
* each SKU's weeks with sales are gathered into one row, joined to the SKU
  master and only then laid out over the calendar, so dense rows are never
  shuffled; every SKU gets the same number of weeks, hence the per-SKU
  windows that follow are free of skew;
* prices are filled, lags and trailing statistics computed in one window
  stage partitioned by SKU and ordered by week;
* category, subcategory, brand and SKU codes are ranked on the SKU
  dimension and ride into the panel with the spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import add_weeks, calendar_parts, week_start, weeks_between
from shelfcast.operators.indexing import dense_codes
from shelfcast.operators.skew import replicated_left_join
from shelfcast.sources.schemas import CODED_COLUMNS

LAGS = (1, 2, 4, 13, 26, 52)
ROLL_WINDOWS = (4, 13, 52)
SEASON = 52
SKU_ATTRIBUTES = ["category", "subcategory", "unit_price", "cost_price", "brand"]

WEEKLY_COLUMNS = ["sku_id", "week", "units_sold", "revenue", "avg_price", "promo_rate"]
DENSE_COLUMNS = WEEKLY_COLUMNS + SKU_ATTRIBUTES + ["week_num", "month", "year", "t"]
LAG_COLUMNS = [f"lag_{k}" for k in LAGS]
ROLL_COLUMNS = [c for w in ROLL_WINDOWS for c in (f"roll_mean_{w}", f"roll_std_{w}")]
CODE_COLUMNS = [f"{c}_code" for c in CODED_COLUMNS]
PANEL_COLUMNS = DENSE_COLUMNS + LAG_COLUMNS + ROLL_COLUMNS + CODE_COLUMNS


def by_sku() -> Window:
    return Window.partitionBy("sku_id").orderBy("week")


def weekly_sku_sales(clean: DataFrame) -> DataFrame:
    """One row per (SKU, Monday-starting week) with a clean line, over all stores.

    ``avg_price`` and ``promo_rate`` are plain per-line means (not weighted by
    quantity); revenue sums the known line values, 0 when none is known.
    """
    return clean.groupBy("sku_id", week_start(F.col("date")).alias("week")).agg(
        F.sum("quantity").alias("units_sold"),
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("revenue"),
        F.avg("unit_price").alias("avg_price"),
        F.avg("promo_flag").cast("double").alias("promo_rate"),
    )


def calendar_bounds(weekly: DataFrame) -> Column:
    """Scalar subquery: ``struct(first, last)`` week over all weekly rows."""
    return weekly.select(F.struct(F.min("week").alias("first"), F.max("week").alias("last"))).scalar()


def week_sequence(bounds: Column) -> Column:
    return F.sequence(bounds["first"], bounds["last"], F.expr("INTERVAL 7 DAYS"))


def week_calendar(weekly: DataFrame) -> DataFrame:
    """Every Monday from the first to the last week with a clean sale.

    ``t`` counts whole weeks from the first one (0 for the first).
    """
    bounds = calendar_bounds(weekly)
    return weekly.sparkSession.range(1).select(F.posexplode(week_sequence(bounds)).alias("t", "week")).select(
        "week", F.col("t").cast("int").alias("t")
    )


def sku_codes(sku_master: DataFrame) -> DataFrame:
    """Code dictionary: ``(column_name, value, code)`` for the coded columns.

    Distinct non-null values of each column, numbered from 0 in binary
    string order. Computed on the SKU dimension, never on the panel.
    """
    stacked = sku_master.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CODED_COLUMNS]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    return dense_codes(distinct, "column_name", "value").select("column_name", "value", "code")


def encode_skus(sku_master: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``<col>_code`` for each coded column; null or unseen values get -1.

    Many SKUs share a category or brand, so each of those keys is spread over
    several tasks.
    """
    out = sku_master
    for c in CODED_COLUMNS:
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}_code")
        )
        out = out.join(lookup, c, "left") if c == "sku_id" else replicated_left_join(out, lookup, c, "sku_id")
    return out.select(
        *sku_master.columns, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(f"{c}_code") for c in CODED_COLUMNS]
    )


def fill_weeks(rows: DataFrame, entries: str, bounds: Column) -> DataFrame:
    """Lay out each row over all calendar weeks; adds ``week`` and ``sale``.

    ``entries`` is an array of ``struct(week, sale)`` with at most one entry per
    calendar week, in any order; it is dropped. ``sale`` is null in all other
    weeks. Each entry is followed by the weeks up to the next one, so the work
    grows with the number of weeks, not with its square.
    """
    kind = rows.schema[entries].dataType
    opening = F.array(F.struct(bounds["first"].alias("week"), F.lit(None).cast(kind.elementType["sale"].dataType).alias("sale")))
    marks = F.concat(opening, F.coalesce(F.sort_array(F.col(entries)), F.array().cast(kind)))
    spans = F.arrays_zip(marks, F.slice(marks, F.lit(2), F.size(marks)))
    others = [c for c in rows.columns if c != entries]
    spread = rows.select(*others, F.explode(spans).alias("_span"))
    start, until = F.col("_span")["0"]["week"], F.coalesce(F.col("_span")["1"]["week"], add_weeks(bounds["last"], 1))
    weeks = F.when(until > start, F.sequence(start, F.date_add(until, -7), F.expr("INTERVAL 7 DAYS")))
    return spread.select("*", F.explode(weeks).alias("week")).select(*others, "week", F.when(F.col("week") == start, F.col("_span")["0"]["sale"]).alias("sale"))


def _densified(weekly: DataFrame, sku_master: DataFrame, extra: list[str]) -> DataFrame:
    """One row per master SKU and calendar week, partitioned by SKU.

    A SKU has at most one entry per calendar week, which bounds its list of sales.
    """
    bounds = calendar_bounds(weekly)
    sales = F.struct("units_sold", "revenue", "avg_price", "promo_rate")
    sold = weekly.groupBy("sku_id").agg(F.collect_list(F.struct("week", sales.alias("sale"))).alias("_sold"))
    spine = sku_master.select("sku_id", *SKU_ATTRIBUTES, *extra).repartition("sku_id").join(sold, "sku_id", "left").withColumn("_first", bounds["first"])
    of_week = F.col("sale")
    return fill_weeks(spine, "_sold", bounds).select(
        "sku_id",
        "week",
        F.coalesce(of_week["units_sold"], F.lit(0.0)).alias("units_sold"),
        F.coalesce(of_week["revenue"], F.lit(0.0)).alias("revenue"),
        of_week["avg_price"].alias("avg_price"),
        F.coalesce(of_week["promo_rate"], F.lit(0.0)).alias("promo_rate"),
        *SKU_ATTRIBUTES,
        *extra,
        weeks_between(F.col("_first"), F.col("week")).alias("t"),
    )


def _filled_price(w: Window) -> Column:
    """Forward fill, then backward fill over the leading gap (per SKU)."""
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(
        F.last("avg_price", ignorenulls=True).over(running),
        F.first("avg_price", ignorenulls=True).over(whole),
    )


def _calendar_columns() -> list[Column]:
    return [v.alias(k) for k, v in calendar_parts(F.col("week")).items()]


def dense_sku_week_panel(weekly: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Gap-free master SKU x calendar week panel, before features.

    Weeks without sales get zero units, revenue and promotion rate; the price
    is the SKU's latest earlier price, else its earliest later one. SKUs
    outside the master stay out, but their sales still shape the calendar.
    """
    dense = _densified(weekly, sku_master, [])
    return dense.select(
        *WEEKLY_COLUMNS[:4],
        _filled_price(by_sku()).alias("avg_price"),
        "promo_rate",
        *SKU_ATTRIBUTES,
        *_calendar_columns(),
        "t",
    )


def lag_columns(w: Window) -> list[Column]:
    """``lag_k``: the SKU's units ``k`` weeks earlier (null before the calendar)."""
    return [F.lag("units_sold", k).over(w).alias(f"lag_{k}") for k in LAGS]


def rolling_columns(w: Window) -> list[Column]:
    """Trailing mean and sample deviation over the ``n`` previous weeks.

    The current week is excluded, and both are null unless all ``n``
    earlier weeks exist.
    """
    cols = []
    for n in ROLL_WINDOWS:
        frame = w.rowsBetween(-n, -1)
        full = F.count("units_sold").over(frame) == n
        cols.append(F.when(full, F.avg("units_sold").over(frame)).alias(f"roll_mean_{n}"))
        cols.append(F.when(full, F.stddev_samp("units_sold").over(frame)).alias(f"roll_std_{n}"))
    return cols


def featured_panel(weekly: DataFrame, sku_master: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Dense panel plus lags, trailing statistics and (optionally) codes.

    All window expressions share the partitioning by SKU that the dense panel
    already has, so Spark plans one window stage and no further shuffle.
    """
    extra = []
    master = sku_master
    if codes is not None:
        master = encode_skus(sku_master, codes)
        extra = CODE_COLUMNS
    dense = _densified(weekly, master, extra)
    w = by_sku()
    return dense.select(
        *WEEKLY_COLUMNS[:4],
        _filled_price(w).alias("avg_price"),
        "promo_rate",
        *SKU_ATTRIBUTES,
        *_calendar_columns(),
        "t",
        *lag_columns(w),
        *rolling_columns(w),
        *extra,
    )


def trim_warmup(panel: DataFrame) -> DataFrame:
    """Drop each SKU's first season, the weeks without ``lag_52``.

    Every SKU starts at calendar week 0, so no lag has to be computed for it.
    """
    return panel.where(F.col("t") >= SEASON)


def trimmed_codes(weekly: DataFrame, sku_master: DataFrame) -> DataFrame:
    """The code dictionary of the trimmed panel.

    The trimmed panel holds every master SKU whenever the calendar spans more
    than one season, and nothing otherwise; the dictionary follows suit. The
    ranking itself only reads the SKU master.
    """
    bounds = calendar_bounds(weekly)
    spans = bounds["last"] >= add_weeks(bounds["first"], SEASON)
    return sku_codes(sku_master).where(spans)


def weekly_panel(weekly: DataFrame, sku_master: DataFrame) -> DataFrame:
    """The trimmed, encoded feature panel the demand model trains on.

    One row per master SKU x calendar week after the first season; ``t``
    keeps counting from the first calendar week, so kept rows start at 52.
    """
    codes = sku_codes(sku_master)
    return trim_warmup(featured_panel(weekly, sku_master, codes)).select(*PANEL_COLUMNS)
