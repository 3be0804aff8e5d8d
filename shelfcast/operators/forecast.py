"""Demand forecasts built on the weekly tables.

Recursive forecasts keep one row per SKU with its recent demand as an
``array<double>``: each step derives its features from the array and
appends the prediction, so no step shuffles. Features for a future week:

* ``lag_k``: the value ``k`` weeks back, 0 when the history is shorter;
* ``roll_mean_w`` / ``roll_std_w``: mean and deviation of the up to ``w``
  latest values (mean 0 with none, deviation 0 with fewer than two);
  the deviation divides by ``n`` unless ``sample_std`` asks for ``n - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, array_std, lag_from_end, tail
from shelfcast.functions.calendar import add_weeks, calendar_parts, weeks_between
from shelfcast.operators.panel import LAGS, ROLL_WINDOWS, SEASON, calendar_bounds

HORIZON = 8
HISTORY_WEEKS = 52
MOVING_AVERAGE_WEEKS = 4


def panel_bounds(panel: DataFrame) -> Column:
    """Scalar subquery: ``struct(first, last)`` week of a (trimmed) panel."""
    return panel.select(F.struct(F.min("week").alias("first"), F.max("week").alias("last"))).scalar()


def horizon_weeks(sku_ids: DataFrame, last_week: Column, horizon: int = HORIZON) -> DataFrame:
    """One row per SKU and step ``h = 1..horizon`` with ``week = last + h weeks``."""
    return sku_ids.select("sku_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
        "week", add_weeks(last_week, F.col("h"))
    )


def seasonal_naive_forecast(
    weekly: DataFrame, sku_master: DataFrame, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Each master SKU's demand ``season`` weeks before every future week.

    The future weeks follow the last calendar week; a source week without
    sales, or outside the calendar, forecasts 0. Only the weekly rows of the
    ``horizon`` source weeks are read.
    """
    last = calendar_bounds(weekly)["last"]
    steps = horizon_weeks(sku_master.select("sku_id"), last, horizon).withColumn(
        "source_week", add_weeks(F.col("week"), -season)
    )
    lo, hi = add_weeks(last, 1 - season), add_weeks(last, horizon - season)
    past = weekly.where((F.col("week") >= lo) & (F.col("week") <= hi)).select(
        "sku_id", F.col("week").alias("source_week"), "units_sold"
    )
    return steps.join(past, ["sku_id", "source_week"], "left").select(
        "sku_id", "week", F.coalesce("units_sold", F.lit(0.0)).alias("forecast_units")
    )


def demand_history(panel: DataFrame, sku_master: DataFrame, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Each master SKU's latest ``weeks`` panel values as one ordered array.

    ``last_week`` is the panel's last week; the array is oldest first and
    shorter when the panel is. Only the last ``weeks`` weeks are read, so a
    SKU's array is bounded by ``weeks`` values.
    """
    last = panel_bounds(panel)["last"]
    recent = panel.where(F.col("week") > add_weeks(last, -weeks)).select("sku_id", "week", "units_sold")
    arrays = recent.groupBy("sku_id").agg(
        F.sort_array(F.collect_list(F.struct("week", "units_sold"))).alias("_h")
    )
    return (
        sku_master.select("sku_id")
        .join(arrays, "sku_id", "left")
        .select(
            "sku_id",
            last.alias("last_week"),
            F.coalesce(F.transform("_h", lambda s: s["units_sold"]), F.array().cast("array<double>")).alias("history"),
        )
    )


def history_features(history: Column, sample_std: bool = False) -> list[Column]:
    """Lag and trailing-window features for the week after ``history``."""
    cols = [lag_from_end(history, k).alias(f"lag_{k}") for k in LAGS]
    for w in ROLL_WINDOWS:
        window = tail(history, w)
        cols.append(array_mean(window).alias(f"roll_mean_{w}"))
        cols.append(array_std(window, sample=sample_std).alias(f"roll_std_{w}"))
    return cols


def future_covariates(week: Column, t: Column) -> list[Column]:
    """Calendar parts, trend index and a zero promotion rate for a future week."""
    return [v.alias(k) for k, v in calendar_parts(week).items()] + [
        t.cast("int").alias("t"),
        F.lit(0.0).alias("promo_rate"),
    ]


def moving_average_path(history: Column, horizon: int = HORIZON, window: int = MOVING_AVERAGE_WEEKS) -> Column:
    """Predictions of a recursive ``window``-week moving average.

    Each step predicts the mean of the ``window`` latest values (all of them
    when fewer, 0 when none) and appends it; returns the ``horizon``
    predictions in order. Evaluated as one array expression per row.
    """
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        history,
        lambda acc, _step: F.concat(acc, F.array(array_mean(tail(acc, window)))),
    )
    return F.slice(grown, F.size(grown) - F.lit(horizon - 1), F.lit(horizon))


def recursive_moving_average_forecast(
    history: DataFrame, horizon: int = HORIZON, window: int = MOVING_AVERAGE_WEEKS
) -> DataFrame:
    """Forecast ``horizon`` weeks from ``demand_history`` rows by a recursive moving average."""
    path = moving_average_path(tail(F.col("history"), window), horizon, window)
    return history.select(
        "sku_id", "last_week", F.posexplode(path).alias("_pos", "forecast_units")
    ).select(
        "sku_id",
        add_weeks(F.col("last_week"), F.col("_pos") + 1).alias("week"),
        "forecast_units",
    )


def first_step_features(
    history: DataFrame,
    coded_skus: DataFrame,
    first_week: Column,
    sample_std: bool = False,
    t_offset: int = 0,
) -> DataFrame:
    """The model's 23 features for the first week after ``history``.

    ``coded_skus`` carries ``sku_id``, list and cost prices and the four
    codes. ``t`` counts weeks from ``first_week``, plus ``t_offset``.
    """
    week = add_weeks(F.col("last_week"), 1)
    return history.join(coded_skus, "sku_id", "left").select(
        "sku_id",
        week.alias("week"),
        *history_features(F.col("history"), sample_std),
        *future_covariates(week, weeks_between(first_week, week) + t_offset),
        "unit_price",
        "cost_price",
        *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(f"{c}_code") for c in ("category", "subcategory", "brand", "sku_id")],
    )
