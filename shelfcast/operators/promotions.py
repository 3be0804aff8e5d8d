"""Demand with and without promotions, and whether sales lines name the right one.

Promotions are matched by date window and target.

A promotion aims at one SKU, a category, a brand or all SKUs. Demand is first
summed per target and week and only then joined to the promotions' weeks, so
no table of all SKU-weeks under each promotion ever exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.operators.panel import calendar_bounds, week_sequence

#: How a promotion names its target, and the SKU column that must equal it.
TARGETS = {"SKU": "sku_id", "Category": "category", "Brand": "brand"}
EVERYTHING = "All"


def _targets_of_sku() -> Column:
    """All (target_type, target_value) that cover a SKU."""
    named = [F.struct(F.lit(kind).alias("target_type"), F.col(column).alias("target_value")) for kind, column in TARGETS.items()]
    whole = F.struct(F.lit(EVERYTHING).alias("target_type"), F.lit(EVERYTHING).alias("target_value"))
    return F.filter(F.array(*named, whole), lambda t: t["target_value"].isNotNull())


def promotion_weeks(promotions: DataFrame, bounds: Column) -> DataFrame:
    """One row per promotion and calendar week in which one of its days lies.

    A window that ends before it starts, or lacks a date, has none.
    """
    first, last = F.greatest(week_start(F.col("start_date")), bounds["first"]), F.least(week_start(F.col("end_date")), bounds["last"])
    sound = (F.col("start_date") <= F.col("end_date")) & (first <= last)
    value = F.when(F.col("target_type") == EVERYTHING, EVERYTHING).otherwise(F.col("target_value"))
    week = F.explode(F.when(sound, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))))
    return promotions.select("promo_id", "target_type", value.alias("target_value"), week.alias("week"))


def promotion_uplift(weekly: DataFrame, sku_master: DataFrame, promotions: DataFrame) -> DataFrame:
    """Mean weekly demand under each promotion against the same SKUs' usual demand.

    A SKU's usual demand is its mean over the calendar weeks that no promotion
    covers; SKUs without such weeks are left out. Overlapping promotions each
    count a week. ``uplift_pct`` is null where usual demand is 0, and all means
    are null for promotions that match nothing.
    """
    bounds = calendar_bounds(weekly)
    target = ["target_type", "target_value"]
    during = promotion_weeks(promotions, bounds)
    # A target's weeks are bounded by the calendar.
    covered = during.groupBy(*target).agg(F.collect_set("week").alias("weeks"))
    reached = sku_master.select("sku_id", F.inline(_targets_of_sku())).join(covered, target)
    reached = reached.groupBy("sku_id").agg(F.array_distinct(F.flatten(F.collect_list("weeks"))).alias("promoted"))

    none = F.array().cast("array<date>")
    skus = sku_master.select("sku_id", _targets_of_sku().alias("targets")).join(reached, "sku_id", "left").withColumn("promoted", F.coalesce("promoted", none))
    free = F.size(week_sequence(bounds)) - F.size("promoted")
    usual = F.when(~F.array_contains("promoted", F.col("week")), F.col("units_sold"))
    sold = skus.select("sku_id", "promoted").join(weekly.select("sku_id", "week", "units_sold"), "sku_id").groupBy("sku_id").agg(F.sum(usual).alias("usual"))
    based = skus.where(free > 0).join(sold, "sku_id", "left").select("sku_id", "targets", (F.coalesce("usual", F.lit(0.0)) / free).alias("base"))

    groups = based.select("base", F.inline("targets")).groupBy(*target).agg(F.count("*").alias("skus"), F.avg("base").alias("base"))
    demand = based.select("sku_id", "targets").join(weekly.select("sku_id", "week", "units_sold"), "sku_id")
    demand = demand.select("week", "units_sold", F.inline("targets")).groupBy(*target, "week").agg(F.sum("units_sold").alias("units"))
    matched = (
        during.join(groups, target).join(demand, [*target, "week"], "left")
        .groupBy("promo_id").agg(F.max("skus").alias("skus"), F.sum("skus").alias("sku_weeks"), F.sum("units").alias("units"), F.max("base").alias("base"))
    )
    mean = F.coalesce("units", F.lit(0.0)) / F.col("sku_weeks")
    return promotions.select("promo_id").join(matched, "promo_id", "left").select(
        "promo_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("skus", "sku_weeks")],
        mean.alias("promo_weekly_units"),
        F.col("base").alias("base_weekly_units"),
        F.try_divide(100 * (mean - F.col("base")), F.when(F.col("base") != 0, F.col("base"))).alias("uplift_pct"),
    )


#: What can be wrong with the promotion that a sales line names.
UNKNOWN, OUTSIDE_WINDOW, WRONG_TARGET, WRONG_DISCOUNT = FAULTS = ("unknown", "outside_window", "wrong_target", "wrong_discount")


def promotion_faults(clean: DataFrame, sku_master: DataFrame, promotions: DataFrame) -> DataFrame:
    """The clean lines that name a promotion, with ``faults`` (array<string>): all that is wrong with it.

    An unknown promotion has no other fault. A promotion without a discount
    accepts any; a SKU without a category or brand is no target of one.
    """
    plan = promotions.select("promo_id", F.struct("start_date", "end_date", "target_type", "target_value", "discount_pct").alias("plan"))
    lines = clean.where("promo_id is not null").join(plan, "promo_id", "left")
    lines = lines.join(sku_master.select("sku_id", F.struct("category", "brand").alias("sku")), "sku_id", "left")
    day, known = F.to_date("date"), F.col("plan").isNotNull()
    aimed = F.col("plan.target_type") == EVERYTHING
    for kind, column in TARGETS.items():
        own = F.col(column if column == "sku_id" else f"sku.{column}")
        aimed |= (F.col("plan.target_type") == kind) & F.coalesce(F.col("plan.target_value") == own, F.lit(False))
    wrong = {
        UNKNOWN: ~known,
        OUTSIDE_WINDOW: (day < F.col("plan.start_date")) | (day > F.col("plan.end_date")),
        WRONG_TARGET: known & ~F.coalesce(aimed, F.lit(False)),
        WRONG_DISCOUNT: F.col("discount_pct") != F.col("plan.discount_pct"),
    }
    return lines.select(*clean.columns, F.array_compact(F.array(*[F.when(is_so, fault) for fault, is_so in wrong.items()])).alias("faults"))


def promotion_audit(checked: DataFrame, promotions: DataFrame) -> DataFrame:
    """Lines per promotion and fault, from :func:`promotion_faults`; promotions without lines have 0."""
    counts = checked.groupBy("promo_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        *[F.count_if(F.array_contains("faults", fault)).alias(f"{fault}_lines") for fault in FAULTS],
        F.count_if(F.size("faults") == 0).alias("valid_lines"),
    )
    return promotions.select("promo_id").join(counts, "promo_id", "full").na.fill(0, [c for c in counts.columns if c != "promo_id"])
