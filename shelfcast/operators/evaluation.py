"""Planner-label recall, impact summaries and data-quality figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import iso_date_text
from shelfcast.operators.risk import HEALTHY, MARKDOWN_CLEAR, REORDER_NOW, WATCH_VOLATILE, score_positions

STOCKOUT_RISK = "STOCKOUT_RISK"
SLOW_MOVER = "SLOW_MOVER"
NO_LABEL = "NONE"
# Which action catches each label; Watch / volatile catches both.
LABEL_ACTIONS = ((STOCKOUT_RISK, REORDER_NOW), (SLOW_MOVER, MARKDOWN_CLEAR))


def sku_flag_sets(flags: DataFrame) -> DataFrame:
    """One label set per SKU: distinct flags sorted and joined with ``|``.

    The set is built map-side (``collect_set``), so its size is bounded by
    the number of distinct labels whatever the SKU's row count.
    """
    return flags.groupBy("sku_id").agg(
        F.array_join(F.array_sort(F.collect_set("flag")), "|").alias("flag"),
        F.count(F.lit(1)).alias("label_rows"),
    )


def labelled_risk(risk: DataFrame, flags: DataFrame) -> DataFrame:
    """Risk rows with their label set, ``NONE`` when unlabelled."""
    sets = sku_flag_sets(flags).select("sku_id", "flag")
    return risk.select("sku_id", "action", "risk_level").join(sets, "sku_id", "left").select(
        "sku_id", "action", "risk_level", F.coalesce("flag", F.lit(NO_LABEL)).alias("flag")
    )


def flag_recall(risk: DataFrame, flags: DataFrame, match: str = "exact") -> DataFrame:
    """Recall of risk actions against planner labels.

    ``match="exact"``: a SKU counts for a label only when its whole label
    set equals it, so a SKU with both labels counts for neither.
    ``match="contains"``: it counts for every label it carries.
    A label's SKUs are detected by its action or by Watch / volatile; recall
    is 0 without flagged SKUs. No rows at all when there are no labels.
    """
    labelled = labelled_risk(risk, flags)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for label, action in LABEL_ACTIONS:
        flagged = (
            F.col("flag") == label if match == "exact" else F.array_contains(F.split(F.col("flag"), r"\|"), label)
        )
        caught = F.col("action").isin(action, WATCH_VOLATILE)
        aggs.append(F.count_if(flagged).alias(f"{label}_n"))
        aggs.append(F.count_if(flagged & caught).alias(f"{label}_hit"))
    totals = labelled.agg(*aggs)
    label_rows = flags.select(F.count(F.lit(1))).scalar()
    entries = [
        F.struct(
            F.lit(label).alias("ground_truth"),
            F.col(f"{label}_n").alias("n_flagged_skus"),
            F.col(f"{label}_hit").alias("detected_action_or_watch"),
        )
        for label, _ in LABEL_ACTIONS
    ]
    rows = totals.where(label_rows > 0).select(F.inline(F.array(*entries)))
    return rows.withColumn(
        "recall",
        F.when(F.col("n_flagged_skus") > 0, F.col("detected_action_or_watch") / F.col("n_flagged_skus")).otherwise(
            F.lit(0.0)
        ),
    )


def impact_summary(risk: DataFrame, horizon_weeks: int = 8, lead_time_weeks: int = 2) -> DataFrame:
    """Money at risk, capital locked, SKUs per action, and the settings used."""
    return risk.agg(
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("sales_at_risk_rupees"),
        F.coalesce(F.sum("locked_capital"), F.lit(0.0)).alias("locked_capital_rupees"),
        *_action_counts(),
        F.lit(horizon_weeks).cast("int").alias("forecast_horizon_weeks"),
        F.lit(lead_time_weeks).cast("int").alias("lead_time_proxy_weeks"),
    )


def _action_counts():
    return [
        F.count_if(F.col("action") == REORDER_NOW).alias("reorder_now_skus"),
        F.count_if(F.col("action") == MARKDOWN_CLEAR).alias("markdown_clear_skus"),
        F.count_if(F.col("action") == WATCH_VOLATILE).alias("watch_volatile_skus"),
        F.count_if(F.col("action") == HEALTHY).alias("healthy_skus"),
    ]


def category_impact(risk: DataFrame) -> DataFrame:
    """Impact per category text (null is its own category)."""
    return risk.groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"),
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("sales_at_risk"),
        F.coalesce(F.sum("locked_capital"), F.lit(0.0)).alias("locked_capital"),
        *_action_counts(),
    )


def risk_scenarios(position: DataFrame, demands: DataFrame, flags: DataFrame, lead_times: list[int], multipliers: list[float]) -> DataFrame:
    """Actions, money at risk and agreement with planner labels under each assumption.

    One row per lead time and overstock multiplier. ``demands`` comes from
    :func:`~shelfcast.operators.risk.lead_time_demands` for ``lead_times``.
    Positions are joined once; each task scores them under all assumptions and
    sends one row per assumption. Recall is as in :func:`flag_recall` for whole
    label sets; precision is the share of SKUs with an action that planners
    labelled. Both are 0 where nothing can be divided by.
    """
    pairs = [(i, n, m) for i, n in enumerate(lead_times) for m in multipliers]
    assumed = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(n).alias("lead_time_weeks"), F.lit(float(m)).alias("overstock_multiplier")) for i, n, m in pairs])
    labels = sku_flag_sets(flags).select("sku_id", "flag")
    joined = position.drop("forecast_lead_time").join(demands, "sku_id", "left").join(labels, "sku_id", "left")
    each = joined.select("*", F.inline(assumed)).withColumn("forecast_lead_time", F.coalesce(F.get("lead_time_demands", F.col("at")), F.lit(0.0)))
    keys = ["lead_time_weeks", "overstock_multiplier"]
    scored = score_positions(each, F.col("overstock_multiplier"), [*keys, "flag"])
    ratios = []
    for name, (label, action) in zip(("stockout", "slow_mover"), LABEL_ACTIONS):
        flagged, caught = F.col("flag") == label, F.col("action").isin(action, WATCH_VOLATILE)
        for ratio, among in (("recall", flagged), ("precision", caught)):
            share = F.try_divide(F.count_if(flagged & caught), F.count_if(among))
            ratios.append(F.coalesce(share, F.lit(0.0)).alias(f"{name}_{ratio}"))
    money = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("sales_at_risk", "locked_capital")]
    return scored.groupBy(*keys).agg(*_action_counts(), *money, *ratios)


def quality_summary(
    raw_sales: DataFrame,
    clean: DataFrame,
    panel: DataFrame,
    inventory: DataFrame,
    flags: DataFrame | None,
) -> DataFrame:
    """The ten data-quality figures of a panel build, as one row.

    Each figure is a scalar subquery over its own table, so the tables are
    scanned independently and nothing is joined. ``duplicate_rows_removed``
    is raw minus clean rows, so it includes rows dropped for missing keys.
    """
    spark = clean.sparkSession
    sales = clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("lo"),
        F.max("date").alias("hi"),
        F.count_distinct("sku_id").alias("skus"),
        F.count_distinct("store_id").alias("stores"),
        F.count_if(F.col("promo_id").isNull()).alias("no_promo"),
    )
    stats = sales.select(F.struct(*sales.columns)).scalar()
    raw_rows = raw_sales.select(F.count(F.lit(1))).scalar()
    flag_rows = F.lit(0).cast("long") if flags is None else flags.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        stats["n"].alias("sales_rows_after_cleaning"),
        iso_date_text(F.to_date(stats["lo"])).alias("sales_min_date"),
        iso_date_text(F.to_date(stats["hi"])).alias("sales_max_date"),
        stats["skus"].alias("unique_skus"),
        stats["stores"].alias("unique_stores"),
        (raw_rows - stats["n"]).alias("duplicate_rows_removed"),
        stats["no_promo"].alias("missing_promo_id_rows"),
        panel.select(F.count(F.lit(1))).scalar().alias("weekly_panel_rows"),
        inventory.select(F.count(F.lit(1))).scalar().alias("inventory_rows"),
        flag_rows.alias("flag_rows"),
    )
