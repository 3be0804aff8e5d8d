"""Planning queries over stored risk and forecast tables.

These answer the questions of the planner dashboard and the scoring
service as table operators: lookups take a table of requested SKU ids,
so one id and a million ids run the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import add_weeks, iso_date_text
from shelfcast.operators.risk import REORDER_NOW, risk_order
from shelfcast.operators.skew import salted_left_join

ALL = "All"
DECISION_QUEUE_SIZE = 200
RECENT_WEEKS = 40
MIN_SKU_ID_LENGTH = 3

QUEUE_COLUMNS = [
    "sku_id", "sku_name", "category", "stock_on_hand", "forecast_lead_time", "forecast_8w",
    "risk_level", "action", "reorder_qty", "sales_at_risk", "locked_capital",
]
CARD_COLUMNS = [
    "sku_id", "sku_name", "category", "action", "risk_level", "reorder_qty",
    "stock_on_hand", "coverage_weeks", "sales_at_risk", "locked_capital",
]
GRID_COLUMNS = [
    "sku_id", "sku_name", "category", "forecast_lead_time", "stock_on_hand",
    "sales_at_risk", "action", "forecast_8w", "coverage_weeks",
]


def list_categories(risk: DataFrame) -> DataFrame:
    """Distinct non-null categories, in binary string order."""
    return risk.where(F.col("category").isNotNull()).select("category").distinct().orderBy("category")


def filter_category(risk: DataFrame, category: str = ALL) -> DataFrame:
    """Rows of one category (exact match), or every row for ``All``."""
    return risk if category == ALL else risk.where(F.col("category") == F.lit(category))


def decision_queue(risk: DataFrame, category: str = ALL, k: int = DECISION_QUEUE_SIZE, severity: bool = False) -> DataFrame:
    """The first ``k`` rows in risk order, numbered from 1.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``k`` rows and only those are merged.
    """
    top = filter_category(risk, category).orderBy(*risk_order(severity)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*risk_order(severity))).cast("int"))
    return ranked.select("rank", *QUEUE_COLUMNS).orderBy("rank")


def decision_queue_per_category(risk: DataFrame, k: int = DECISION_QUEUE_SIZE) -> DataFrame:
    """Every category's top ``k`` in one pass (null category is its own).

    The ``row_number() <= k`` filter lets Spark insert a partial per-group
    limit before the shuffle, so even a category holding most rows sends at
    most ``k`` rows per task across the network.
    """
    w = Window.partitionBy("category").orderBy(*risk_order())
    return (
        risk.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", *QUEUE_COLUMNS)
    )


def decision_grid(risk: DataFrame, category: str = ALL) -> DataFrame:
    """Points of the stock versus lead-time demand chart, one per SKU."""
    return filter_category(risk, category).select(*GRID_COLUMNS)


def category_sku_list(risk: DataFrame, category: str = ALL) -> DataFrame:
    """SKU ids selectable within a category, sorted."""
    return filter_category(risk, category).select("sku_id").orderBy("sku_id")


def reorder_now_list(risk: DataFrame) -> DataFrame:
    """SKUs to reorder now (not the volatile ones), largest money at risk first."""
    return (
        risk.where(F.col("action") == REORDER_NOW)
        .select("sku_id", "sku_name", "category", "stock_on_hand", "safety_stock", "forecast_lead_time", "reorder_qty", "sales_at_risk")
        .orderBy(F.col("sales_at_risk").desc(), F.col("sku_id").asc())
    )


def recent_actuals(panel: DataFrame, last_week, weeks: int = RECENT_WEEKS) -> DataFrame:
    """Each SKU's latest ``weeks`` panel weeks of demand.

    Every SKU of the dense panel covers the same weeks, so the latest weeks
    are a filter on ``week``, not a per-SKU ranking.
    """
    return panel.where(F.col("week") > add_weeks(last_week, -weeks)).select(
        "sku_id", "week", F.col("units_sold").alias("actual")
    )


def actual_vs_forecast(actuals: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actuals and forecast lined up by SKU and week for charting.

    History and forecast weeks never overlap, so the full outer join is a
    plain union: no shuffle.
    """
    left = actuals.select("sku_id", "week", "actual", F.lit(None).cast("double").alias("forecast"))
    right = forecast.select("sku_id", "week", F.lit(None).cast("double").alias("actual"), F.col("forecast_units").alias("forecast"))
    return left.unionByName(right)


def planning_cards(risk: DataFrame, panel: DataFrame, forecast: DataFrame, weeks: int = RECENT_WEEKS) -> DataFrame:
    """One card per risk row: its action and money at risk, recent demand and forecast.

    ``actuals`` holds the latest ``weeks`` panel weeks and ``forecast`` all
    forecast weeks, both in order and empty without rows. Each list is gathered
    per SKU, so its length is bounded by the weeks.
    """

    def listed(rows: DataFrame, value: str, name: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("week", value)))
        return rows.groupBy("sku_id").agg(entries.alias(name))

    recent = recent_actuals(panel, panel.select(F.max("week")).scalar(), weeks)
    lists = (listed(recent, "actual", "actuals"), listed(forecast, "forecast_units", "forecast"))
    cards = risk.select(*CARD_COLUMNS)
    for entries in lists:
        cards = cards.join(entries, "sku_id", "left")
    return cards.select(*CARD_COLUMNS, *[F.coalesce(e.columns[1], F.array().cast(e.schema[1].dataType)).alias(e.columns[1]) for e in lists])


def service_health(risk: DataFrame) -> DataFrame:
    """Status of the scoring service and how many SKUs it can score."""
    return risk.agg(F.lit("ok").alias("status"), F.count_distinct("sku_id").alias("skus"))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-null SKU ids as clients sent them (map-side distinct)."""
    return requests.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()


def risk_lookup(requests: DataFrame, risk: DataFrame) -> DataFrame:
    """The risk row of every requested id, ``found = false`` for unknown ids."""
    stored = risk.select("sku_id", "action", "risk_level", "reorder_qty", "sales_at_risk", "stock_on_hand", F.lit(True).alias("_hit"))
    return requested_ids(requests).join(stored, "sku_id", "left").select(
        "sku_id",
        F.coalesce("_hit", F.lit(False)).alias("found"),
        "action",
        "risk_level",
        "reorder_qty",
        "sales_at_risk",
        "stock_on_hand",
    )


def forecast_lists(forecast: DataFrame) -> DataFrame:
    """Per SKU: its forecast rows ordered by week (ISO text) and their count."""
    entries = F.struct(F.col("week").alias("_w"), iso_date_text(F.col("week")).alias("week"), "forecast_units")
    grouped = forecast.groupBy("sku_id").agg(F.sort_array(F.collect_list(entries)).alias("_f"))
    return grouped.select(
        "sku_id",
        F.size("_f").cast("int").alias("horizon_weeks"),
        F.transform("_f", lambda e: F.struct(e["week"].alias("week"), e["forecast_units"].alias("forecast_units"))).alias("forecast"),
    )


def forecast_lookup(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """The stored forecast of every requested id that has one."""
    return forecast_lists(forecast).join(requested_ids(requests), "sku_id", "left_semi")


def request_answers(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """One stored answer per SKU that has a risk row and forecast rows."""
    return (
        risk.select("sku_id", "action", "risk_level", "reorder_qty", "sales_at_risk", "locked_capital")
        .join(forecast_lists(forecast), "sku_id", "inner")
        .withColumn("_ok", F.lit(True))
    )


def answer_requests(joined: DataFrame) -> DataFrame:
    """Status and answer fields of requests joined to :func:`request_answers`."""
    valid = F.col("sku_id").isNotNull() & (F.length("sku_id") >= MIN_SKU_ID_LENGTH)
    ok = valid & F.col("_ok").isNotNull()
    status = F.when(~valid, F.lit("invalid")).when(ok, F.lit("ok")).otherwise(F.lit("unknown"))
    fields = ["action", "risk_level", "reorder_qty", "sales_at_risk", "locked_capital", "horizon_weeks", "forecast"]
    return joined.select(
        "request_id",
        "requested_at",
        "sku_id",
        status.alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in fields],
    )


def score_requests(requests: DataFrame, risk: DataFrame, forecast: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Answer every request from stored risk and forecast rows.

    ``status``: ``invalid`` for a null id or one under 3 characters;
    ``unknown`` unless the id matches a risk row exactly and has forecast
    rows; else ``ok`` with the risk fields and the ordered forecast. Repeated
    requests are answered separately. The join to the per-SKU answers is
    salted for ids asked for very often, so a hot SKU spreads over tasks.
    """
    answers = request_answers(risk, forecast)
    base = requests.select("request_id", "requested_at", "sku_id")
    return answer_requests(salted_left_join(base, answers, "sku_id", "request_id", hot_rows))
