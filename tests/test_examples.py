"""Worked examples with hand-computed results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import sales_rows, sku_rows, ts
from shelfcast.functions import parsing
from shelfcast.operators import cleaning, evaluation, forecast, panel, risk
from shelfcast.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up feed rows: a repeat, a value to impute, a return, a repeat that
    # only matches once "abc" is coerced, a bad date, a missing SKU, an "NA"
    # promotion and a SKU the master does not know.
    t1, t2 = ts("2024-01-01"), ts("2024-01-15")
    rows = [
        ("01/01/2024", "SKU00001", "ST01", "2", "10", "20", "0", None, 1, 1, t1),
        ("01/01/2024", "SKU00001", "ST01", "2", "10", "20", "0", None, 1, 1, t1),
        ("07/01/2024", "SKU00001", "ST02", "3", "20", "", "10", "PROMO001", 2, 1, ts("2024-01-07")),
        ("15/01/2024", "SKU00001", "ST01", "-1", "12", "-12", "", "", 3, 1, t2),
        ("15/01/2024", "SKU00001", "ST01", "abc", "12", "-12", "0", "", 3, 1, t2),
        ("31/02/2024", "SKU00001", "ST01", "1", "10", "10", "0", None, 4, 1, t1),
        ("08/01/2024", "", "ST01", "1", "10", "10", "0", None, 5, 1, t1),
        ("08/01/2024", "SKU00002", "ST01", "4", "", "", "0", "NA", 6, 1, ts("2024-01-08")),
        ("15/01/2024", "SKU00002", "ST01", "1", "5", "5", "0", None, 7, 1, t2),
        ("22/01/2024", "SKU09999", "ST03", "1", "7", "7", "0", None, 8, 1, ts("2024-01-22")),
    ]
    return sales_rows(spark, rows)


def test_parsers(spark):
    cases = spark.createDataFrame(
        [("01/02/2024", "3"), ("1-2-2024 9:05", "2.0"), ("2024-2-1 10:11:12", "-1e2"), ("31/02/2023", "3 units"),
         ("0001/01/2022", "12,50"), ("TBD", "NaN"), ("01/01/2022 25:00", "10%"), (None, ".5")],
        "d string, n string",
    )
    from shelfcast.functions.parsing import parse_number, parse_sale_timestamp

    got = cases.select(parse_sale_timestamp(F.col("d")).alias("d"), parse_number(F.col("n")).alias("n")).collect()
    assert [r.d for r in got] == [
        dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1, 9, 5), dt.datetime(2024, 2, 1, 10, 11, 12),
        None, None, None, None, None,
    ]
    assert [r.n for r in got] == [3.0, 2.0, -100.0, None, None, None, None, 0.5]


def test_cleaning_and_quality(spark, dirty):
    clean = cleaning.clean_sales(dirty)
    assert clean.count() == 6
    by_receipt = {r.receipt_id: r for r in clean.collect()}
    assert by_receipt[2].total_value == pytest.approx(54.0)
    assert by_receipt[3].quantity == 0.0 and by_receipt[3].total_value == -12.0
    assert by_receipt[6].promo_flag == 0 and by_receipt[6].total_value is None
    rejects = cleaning.sales_rejects(dirty)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["bad_date", "duplicate", "duplicate", "missing_sku"]
    sku = sku_rows(spark, ["SKU00001", "SKU00002", "SKU00003"])
    weekly = panel.weekly_sku_sales(clean)
    q = evaluation.quality_summary(dirty, clean, panel.weekly_panel(weekly, sku), sku, None).first()
    assert (q.sales_rows_after_cleaning, q.duplicate_rows_removed, q.unique_skus, q.unique_stores) == (6, 4, 3, 3)
    assert q.missing_promo_id_rows == 5 and q.flag_rows == 0
    assert (q.sales_min_date, q.sales_max_date) == ("2024-01-01", "2024-01-22")


def test_dense_panel(spark, dirty):
    sku = sku_rows(spark, ["SKU00001", "SKU00002", "SKU00003"])
    weekly = panel.weekly_sku_sales(cleaning.clean_sales(dirty))
    dense = panel.dense_sku_week_panel(weekly, sku).orderBy("sku_id", "week").collect()
    series = {}
    for r in dense:
        series.setdefault(r.sku_id, []).append((r.units_sold, r.revenue, r.avg_price, r.promo_rate))
    assert [s[0] for s in series["SKU00001"]] == [5, 0, 0, 0]
    assert [s[1] for s in series["SKU00001"]] == pytest.approx([74, 0, -12, 0])
    assert [s[2] for s in series["SKU00001"]] == [15, 15, 12, 12]
    assert [s[3] for s in series["SKU00001"]] == [0.5, 0, 0, 0]
    assert [s[0] for s in series["SKU00002"]] == [0, 4, 1, 0]
    assert [s[1] for s in series["SKU00002"]] == [0, 0, 5, 0]
    assert [s[2] for s in series["SKU00002"]] == [5, 5, 5, 5]
    assert [s[2] for s in series["SKU00003"]] == [None] * 4
    assert [r.week for r in dense[:4]] == [D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15), D(2024, 1, 22)]


@pytest.fixture(scope="module")
def ramp(spark):
    start = D(2022, 1, 3)
    rows = [
        ((start + dt.timedelta(weeks=i)).strftime("%d/%m/%Y"), "SKU1", "ST01", str(i), "1", str(i), "0", None, i, 1,
         dt.datetime.combine(start + dt.timedelta(weeks=i), dt.time(12)))
        for i in range(110)
    ]
    sku = sku_rows(spark, ["SKU1"])
    weekly = panel.weekly_sku_sales(cleaning.clean_sales(sales_rows(spark, rows)))
    return weekly, sku, panel.weekly_panel(weekly, sku).cache()


def test_ramp_features(ramp):
    _, _, p = ramp
    assert p.count() == 58
    first = p.orderBy("week").first()
    assert (first.week, first.t, first.lag_1, first.lag_52) == (D(2023, 1, 2), 52, 51.0, 0.0)
    assert first.roll_mean_4 == pytest.approx(49.5) and first.roll_std_4 == pytest.approx(1.290994, abs=1e-6)
    assert first.roll_mean_52 == pytest.approx(25.5) and first.roll_std_52 == pytest.approx(15.154757, abs=1e-6)


def test_ramp_forecast_features(ramp):
    _, sku, p = ramp
    hist = forecast.demand_history(p, sku)
    coded = panel.encode_skus(sku, panel.sku_codes(sku))
    first = forecast.panel_bounds(p)["first"]
    f = forecast.first_step_features(hist, coded, first).first()
    assert (f.week, f.t, f.lag_1, f.lag_52) == (D(2024, 2, 12), 58, 109.0, 58.0)
    assert f.roll_mean_4 == pytest.approx(107.5) and f.roll_std_4 == pytest.approx(1.118034, abs=1e-6)
    assert f.roll_mean_52 == pytest.approx(83.5) and f.roll_std_52 == pytest.approx(15.008331, abs=1e-6)
    a = forecast.first_step_features(hist, coded, first, sample_std=True, t_offset=52).first()
    assert a.t == 110 and a.roll_std_4 == pytest.approx(1.290994, abs=1e-6)
    assert a.roll_std_52 == pytest.approx(15.154757, abs=1e-6)


@pytest.fixture(scope="module")
def risk_case(spark):
    ids = list("ABCDEFGH")
    sku = sku_rows(spark, ids)
    weekly = {"A": 10, "B": 1, "C": 1, "D": 10, "E": 10, "H": 1.25}
    weeks = [D(2025, 11, 3) + dt.timedelta(weeks=k) for k in range(8)]
    fc = spark.createDataFrame([(s, w, float(v)) for s, v in weekly.items() for w in weeks], "sku_id string, week date, forecast_units double")
    stock = {"A": (15, 5), "B": (100, 5), "C": (20, 30), "D": (25, 5), "E": (120, 5), "G": (3, 0), "H": (0, 0)}
    inv = spark.createDataFrame([(s, "ST01", float(a), 0.0, float(b)) for s, (a, b) in stock.items()], schemas.INVENTORY)
    return risk.score_risk(fc, inv, sku).cache()


def test_risk_rules(risk_case):
    rows = {r.sku_id: r for r in risk_case.collect()}
    expect = {
        "A": (-10, -105, 0.1875, "Reorder now", "Medium", 100, 0, 10),
        "B": (93, 88, 12.5, "Markdown / clear", "Medium", 0, 528, 0),
        "C": (-12, 8, 2.5, "Watch / volatile", "High", 120, 48, 12),
        "D": (0, -95, 0.3125, "Healthy", "Low", 0, 0, 0),
        "E": (95, 0, 1.5, "Healthy", "Low", 0, 0, 0),
        "F": (0, 0, math.inf, "Healthy", "Low", 0, 0, 0),
        "G": (3, 3, math.inf, "Markdown / clear", "Medium", 0, 18, 0),
        "H": (-2.5, -15, 0, "Reorder now", "Medium", 25, 0, 2),
    }
    for s, (gap, over, cov, action, level, at_risk, locked, qty) in expect.items():
        r = rows[s]
        assert (r.stockout_gap, r.overstock_units, r.coverage_weeks) == (gap, over, cov), s
        assert (r.action, r.risk_level, r.sales_at_risk, r.locked_capital, r.reorder_qty) == (action, level, at_risk, locked, qty), s
    ranked = [r.sku_id for r in risk_case.orderBy(*risk.risk_order()).collect()]
    assert ranked == list("CDEFAHBG")


def test_impact_and_recall(spark, risk_case):
    impact = evaluation.impact_summary(risk_case).first()
    assert (impact.sales_at_risk_rupees, impact.locked_capital_rupees) == (245, 594)
    assert (impact.reorder_now_skus, impact.markdown_clear_skus, impact.watch_volatile_skus, impact.healthy_skus) == (2, 2, 1, 3)
    flags = spark.createDataFrame(
        [("A", "STOCKOUT_RISK"), ("A", "STOCKOUT_RISK"), ("C", "STOCKOUT_RISK"), ("D", "STOCKOUT_RISK"),
         ("B", "SLOW_MOVER"), ("G", "STOCKOUT_RISK"), ("G", "SLOW_MOVER")],
        schemas.FLAGS,
    )
    exact = {r.ground_truth: r for r in evaluation.flag_recall(risk_case, flags).collect()}
    assert (exact["STOCKOUT_RISK"].n_flagged_skus, exact["STOCKOUT_RISK"].detected_action_or_watch) == (3, 2)
    assert (exact["SLOW_MOVER"].n_flagged_skus, exact["SLOW_MOVER"].recall) == (1, 1.0)
    contains = {r.ground_truth: r for r in evaluation.flag_recall(risk_case, flags, match="contains").collect()}
    assert contains["STOCKOUT_RISK"].n_flagged_skus == 4 and contains["SLOW_MOVER"].n_flagged_skus == 2
    assert evaluation.flag_recall(risk_case, flags.where("false")).count() == 0


def test_times_and_line_ends_that_are_not_valid(spark):
    texts = ["01/02/2024 10:59:59", "01/02/2024 10:59:60", "01/02/2024 10:60", "01/02/2024\n", "3\n", "3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parsing.parse_sale_timestamp(F.col("t")), parsing.parse_number(F.col("t"))).collect()
    assert [r[0] is not None for r in rows] == [True, False, False, False, False, False]
    assert [r[1] for r in rows] == [None, None, None, None, None, 3.0]
