"""Ready-to-run planning queries over a folder of source tables.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Queries that
publish a table write it into a fresh folder under the session's output
root (see :mod:`shelfcast.session`) and return the written rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, evaluation, forecast, monitoring, panel, planning, promotions, replenishment, reporting, risk, stores
from shelfcast.plans.workbench import Workbench
from shelfcast.session import new_run_dir
from shelfcast.sources import results, sinks
from shelfcast.sources.line_table import LineTable
from shelfcast.sources.schemas import FEATURES

QUARTER_STARTS = [dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1)]


# ------------------------------------------------------------------ cleaning


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, de-duplicated sales lines, written as the clean line table."""
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(spark, wb.clean, new_run_dir(spark, "clean_sales") + "/clean_lines")


def typed_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row parsed into typed values, nothing dropped."""
    return cleaning.typed_sales_lines(Workbench(spark, source_dir).raw_sales)


def sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removed raw rows with their reason, written to a quarantine table."""
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(spark, cleaning.sales_rejects(wb.raw_sales), new_run_dir(spark, "sales_rejects") + "/quarantine")


def unknown_sku_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return monitoring.unknown_sku_sales(wb.clean, wb.sku_master)


def merge_sales_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the line table current: store what came in first, then merge the rest of the feed.

    The feed is taken in two deliveries, cut at the time by which three
    quarters of all lines had arrived. Corrected lines replace earlier ones.
    """
    raw = Workbench(spark, source_dir).raw_sales
    table = LineTable(new_run_dir(spark, "merge_sales_corrections") + "/line_table")
    arrived = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    cut = raw.select(F.percentile_approx(arrived, 0.75)).first()[0]
    early = F.coalesce(arrived <= F.lit(cut), F.lit(True))
    for delivery in (early, ~early):
        table.merge(cleaning.clean_sales(table.spread(raw.where(delivery))))
    return table.read(spark)


def late_sales_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.late_sales_by_week(Workbench(spark, source_dir).clean)


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    run = new_run_dir(spark, "data_quality_summary")
    wb.clean = sinks.write_and_reload(spark, wb.clean, f"{run}/clean_sales")
    quality = wb.quality()
    path = f"{run}/quality_summary"
    sinks.write_json_record(quality, path)
    return sinks.read_json_record(spark, path, quality.schema)


def approx_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.approx_quality_counts(Workbench(spark, source_dir).clean)


def approx_weekly_active_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.approx_weekly_active_skus(Workbench(spark, source_dir).clean)


# ---------------------------------------------------------------- loading


def load_sku_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workbench(spark, source_dir).sku_master


def load_store_master(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(spark, wb.store_master, new_run_dir(spark, "load_store_master") + "/store_master")


def load_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workbench(spark, source_dir).promotions


def load_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(spark, wb.inventory, new_run_dir(spark, "load_inventory_snapshot") + "/inventory_snapshot")


def load_inventory_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planner labels; empty when the source is absent (curated copy only if present)."""
    wb = Workbench(spark, source_dir)
    if wb.flags is None:
        return wb.flags_or_empty
    return sinks.write_and_reload(spark, wb.flags, new_run_dir(spark, "load_inventory_flags") + "/sku_inventory_flags")


# ------------------------------------------------------------------ panel


def weekly_sku_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workbench(spark, source_dir).weekly


def week_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel.week_calendar(Workbench(spark, source_dir).weekly)


def dense_sku_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workbench(spark, source_dir).dense_panel


def panel_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return panel.featured_panel(wb.weekly, wb.sku_master).select("sku_id", "week", *panel.LAG_COLUMNS)


def panel_rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return panel.featured_panel(wb.weekly, wb.sku_master).select("sku_id", "week", *panel.ROLL_COLUMNS)


def sku_category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return panel.trimmed_codes(wb.weekly, wb.sku_master)


def sku_demand_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workbench(spark, source_dir).history


def sku_store_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand of every SKU in every store that sells or stocks it, written as a table."""
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(
        spark, stores.sku_store_week_panel(wb.weekly_by_store, wb.inventory, wb.sku_master), new_run_dir(spark, "sku_store_week_panel") + "/panel"
    )


def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand with and without each promotion."""
    wb = Workbench(spark, source_dir)
    return promotions.promotion_uplift(wb.weekly, wb.sku_master, wb.promotions)


def approx_category_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.approx_category_demand_quantiles(Workbench(spark, source_dir).panel)


def sku_week_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide SKU x week demand matrix over the whole calendar."""
    wb = Workbench(spark, source_dir)
    weeks = [r["week"] for r in panel.week_calendar(wb.weekly).orderBy("week").collect()]
    return monitoring.sku_week_matrix(wb.dense_panel, weeks)


# --------------------------------------------------------------- forecasts


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return sinks.write_and_reload(spark, wb.seasonal_forecast, new_run_dir(spark, "seasonal_naive_forecast") + "/forecast")


def forecast_step_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    first = forecast.panel_bounds(wb.panel)["first"]
    return forecast.first_step_features(wb.history, wb.coded_skus, first).select("sku_id", "week", *FEATURES)


def recursive_moving_average_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.recursive_moving_average_forecast(Workbench(spark, source_dir).history)


# ------------------------------------------------------------------- model


# --------------------------------------------------------------------- risk


def risk_assumption_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """How risk figures change with the assumed lead time and overstock multiplier."""
    wb = Workbench(spark, source_dir)
    lead_times = [1, 2, 3, 4]
    position = risk.inventory_position(wb.sku_master, wb.inventory, wb.seasonal_forecast)
    demands = risk.lead_time_demands(wb.seasonal_forecast, lead_times)
    return evaluation.risk_scenarios(position, demands, wb.flags_or_empty, lead_times, [1.0, 1.5, 2.0])


def inventory_position(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return risk.inventory_position(wb.sku_master, wb.inventory, wb.seasonal_forecast)


def inventory_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.inventory_rollup(Workbench(spark, source_dir).inventory)


def lead_time_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.lead_time_demand(Workbench(spark, source_dir).seasonal_forecast)


def reorder_now_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.reorder_now_list(Workbench(spark, source_dir).seasonal_risk)


def sku_flag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.sku_flag_sets(Workbench(spark, source_dir).flags_or_empty)


def labelled_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return evaluation.labelled_risk(wb.seasonal_risk, wb.flags_or_empty)


def seasonal_flag_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return evaluation.flag_recall(wb.seasonal_risk, wb.flags_or_empty)


def flag_recall_contains(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return evaluation.flag_recall(wb.seasonal_risk, wb.flags_or_empty, match="contains")


def seasonal_impact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    impact = evaluation.impact_summary(wb.seasonal_risk)
    path = new_run_dir(spark, "seasonal_impact_summary") + "/impact_summary"
    sinks.write_json_record(impact, path)
    return sinks.read_json_record(spark, path, impact.schema)


def category_impact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.category_impact(Workbench(spark, source_dir).seasonal_risk)


# ----------------------------------------------------------------- planning


def list_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.list_categories(Workbench(spark, source_dir).seasonal_risk)


def category_risk_rows(spark: SparkSession, source_dir: str, category: str = planning.ALL) -> DataFrame:
    return planning.filter_category(Workbench(spark, source_dir).seasonal_risk, category)


def decision_queue(spark: SparkSession, source_dir: str, category: str = planning.ALL) -> DataFrame:
    return planning.decision_queue(Workbench(spark, source_dir).seasonal_risk, category)


def decision_queue_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.decision_queue_per_category(Workbench(spark, source_dir).seasonal_risk)


def severity_decision_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.decision_queue(Workbench(spark, source_dir).seasonal_risk, severity=True)


def decision_grid(spark: SparkSession, source_dir: str, category: str = planning.ALL) -> DataFrame:
    return planning.decision_grid(Workbench(spark, source_dir).seasonal_risk, category)


def category_sku_list(spark: SparkSession, source_dir: str, category: str = planning.ALL) -> DataFrame:
    return planning.category_sku_list(Workbench(spark, source_dir).seasonal_risk, category)


def recent_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return planning.recent_actuals(wb.panel, wb.calendar_last)


def actual_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return planning.actual_vs_forecast(planning.recent_actuals(wb.panel, wb.calendar_last), wb.seasonal_forecast)


def service_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.service_health(Workbench(spark, source_dir).seasonal_risk)


def risk_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return planning.risk_lookup(wb.requests, wb.seasonal_risk)


def forecast_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return planning.forecast_lookup(wb.requests, wb.seasonal_forecast)


def score_sku_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = Workbench(spark, source_dir)
    return planning.score_requests(wb.requests, wb.seasonal_risk, wb.seasonal_forecast)


# ------------------------------------------------- stores, promotions, months


def plan_store_replenishment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cover each store's shortage from other stores' surplus, then from the supplier; written as a table."""
    wb = Workbench(spark, source_dir)
    scored = wb.keep(stores.score_stores(stores.store_positions(wb.weekly_by_store, wb.inventory, wb.sku_master)))
    return sinks.write_and_reload(spark, replenishment.replenishment_plan(scored), new_run_dir(spark, "plan_store_replenishment") + "/replenishment_plan")


def find_silent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that stopped selling in a store, and whether the shelf is empty or the stock unsold."""
    wb = Workbench(spark, source_dir)
    return stores.silent_products(wb.weekly_by_store, wb.inventory, wb.sku_master)


def audit_promotion_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines that name a wrong promotion, and write those lines with their faults to a table."""
    wb = Workbench(spark, source_dir)
    checked = wb.keep(promotions.promotion_faults(wb.clean, wb.sku_master, wb.promotions))
    sinks.write_table(checked.where(F.size("faults") > 0), new_run_dir(spark, "audit_promotion_sales") + "/mismatching_lines")
    return promotions.promotion_audit(checked, wb.promotions)


def report_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by category and city with subtotals and the year-on-year ratio."""
    wb = Workbench(spark, source_dir)
    return reporting.monthly_sales(wb.clean, wb.sku_master, wb.store_master)
