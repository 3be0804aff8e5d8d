"""Plan shape: no Python in the hot path, pushed-down filters, skew-safe top-k."""

import os

import pytest

from shelfcast.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", [ "score_sku_requests"])
def test_no_python_udfs(spark, source, name):
    plan = _plan(getattr(queries, name)(spark, source))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_actuals_is_a_filter_not_a_ranking(spark, source):
    plan = _plan(queries.recent_actuals(spark, source))
    assert "row_number" not in plan


def test_per_category_queue_limits_before_shuffle(spark, source):
    df = queries.decision_queue_per_category(spark, source)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_panel_window_is_partitioned_by_sku(spark, source):
    from shelfcast.operators import panel
    from shelfcast.plans.workbench import Workbench

    wb = Workbench(spark, source, materialize=False)
    text = panel.featured_panel(wb.weekly, wb.sku_master)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in text and "SinglePartition" not in text


def test_dense_rows_are_not_shuffled(spark, source):
    from shelfcast.operators import panel
    from shelfcast.plans.workbench import Workbench

    wb = Workbench(spark, source)
    text = _plan(panel.featured_panel(wb.weekly, wb.sku_master))
    above = text[: text.index("Generate explode")]
    assert "Window" in above and "Exchange" not in above


def test_cleaning_parses_a_date_once_and_compares_lines_behind_the_shuffle(spark, source):
    from shelfcast.operators import cleaning
    from shelfcast.plans.workbench import Workbench

    text = _plan(cleaning.clean_sales(Workbench(spark, source, materialize=False).raw_sales))
    assert text.count("regexp_replace(date") == 1
    assert "Aggregate" in text and "Aggregate" not in text[text.index("Exchange") :]


def test_rows_without_a_key_are_spread(spark):
    from pyspark.sql import functions as F

    from shelfcast.operators.skew import salted_left_join

    big = spark.range(200).select(F.when(F.col("id") < 10, F.col("id")).alias("k"), F.col("id").alias("row"))
    small = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    out = salted_left_join(big, small.hint("merge"), "k", "row")
    assert {(r["row"], r["v"]) for r in out.collect()} == {(i, 2 * i if i < 5 else None) for i in range(200)}
    assert "hashpartitioning(k" in _plan(out) and "_salt" in _plan(out)
