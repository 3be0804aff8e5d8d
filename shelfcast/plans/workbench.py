"""Shared intermediates of one planning run over a folder of source tables.

A :class:`Workbench` reads each source once and builds the cleaned lines,
weekly sales, panel, forecasts and risk rows on first use. The weekly
table and everything derived from it are far smaller than the raw feed
and are reused several times per query (as scalar bounds and as join
inputs), so they are materialised with a reliable ``checkpoint()``: later
steps read the checkpoint instead of recomputing, and survive the loss of
the executors that computed it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, evaluation, forecast, panel, risk, stores
from shelfcast.session import checkpoint_root
from shelfcast.sources import tables


class Workbench:
    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", materialize: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.materialize = materialize
        if materialize:
            checkpoint_root(spark)

    def path(self, name: str) -> str:
        return tables.table_path(self.source_dir, name, self.fmt)

    def keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # ------------------------------------------------------------- sources
    @cached_property
    def raw_sales(self) -> DataFrame:
        return tables.read_sales_text(self.spark, self.path("sales_transactions"), self.fmt)

    @cached_property
    def sku_master(self) -> DataFrame:
        return tables.read_sku_master(self.spark, self.path("sku_master"), self.fmt)

    @cached_property
    def store_master(self) -> DataFrame:
        return tables.read_store_master(self.spark, self.path("store_master"), self.fmt)

    @cached_property
    def promotions(self) -> DataFrame:
        return tables.read_promotions(self.spark, self.path("promotions"), self.fmt)

    @cached_property
    def inventory(self) -> DataFrame:
        return tables.read_inventory(self.spark, self.path("inventory_snapshot"), self.fmt)

    @cached_property
    def flags(self) -> DataFrame | None:
        return tables.read_flags(self.spark, self.path("sku_inventory_flags"), self.fmt)

    @cached_property
    def flags_or_empty(self) -> DataFrame:
        return self.flags if self.flags is not None else tables.empty_table(self.spark, "sku_inventory_flags")

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_score_requests(self.spark, self.path("score_requests"), self.fmt)

    # ---------------------------------------------------------- derived
    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_sales(self.raw_sales)

    @cached_property
    def weekly(self) -> DataFrame:
        return self.keep(panel.weekly_sku_sales(self.clean))

    @cached_property
    def weekly_by_store(self) -> DataFrame:
        return self.keep(stores.weekly_store_sales(self.clean))

    @cached_property
    def codes(self) -> DataFrame:
        return panel.sku_codes(self.sku_master)

    @cached_property
    def coded_skus(self) -> DataFrame:
        return panel.encode_skus(self.sku_master, self.codes)

    @cached_property
    def dense_panel(self) -> DataFrame:
        return panel.dense_sku_week_panel(self.weekly, self.sku_master)

    @cached_property
    def panel(self) -> DataFrame:
        """The trimmed feature panel without codes, for questions that need a few of its columns."""
        return panel.trim_warmup(panel.featured_panel(self.weekly, self.sku_master))

    @cached_property
    def coded_panel(self) -> DataFrame:
        """The trimmed, encoded feature panel."""
        return panel.trim_warmup(panel.featured_panel(self.weekly, self.sku_master, self.codes)).select(*panel.PANEL_COLUMNS)

    @cached_property
    def stored_panel(self) -> DataFrame:
        """The encoded panel for models, which read it many times."""
        return self.keep(self.coded_panel)

    @cached_property
    def calendar_last(self):
        return panel.calendar_bounds(self.weekly)["last"]

    @cached_property
    def seasonal_forecast(self) -> DataFrame:
        return self.keep(forecast.seasonal_naive_forecast(self.weekly, self.sku_master))

    @cached_property
    def seasonal_risk(self) -> DataFrame:
        return self.keep(risk.score_risk(self.seasonal_forecast, self.inventory, self.sku_master))

    @cached_property
    def history(self) -> DataFrame:
        return forecast.demand_history(self.panel, self.sku_master)

    def quality(self) -> DataFrame:
        return evaluation.quality_summary(self.raw_sales, self.clean, self.panel, self.inventory, self.flags)
