"""Laws that hold between tables, and promotions against a plain loop."""

import datetime as dt
import os
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, promotions, replenishment, risk, stores
from shelfcast.plans.workbench import Workbench
from shelfcast.sources import schemas


@pytest.fixture(scope="module")
def wb(spark, data_root):
    return Workbench(spark, os.path.join(data_root, "sf0.001"))


def test_stores_add_up_to_their_sku(wb):
    panel = stores.sku_store_week_panel(wb.weekly_by_store, wb.inventory, wb.sku_master).persist()
    assert panel.count() == panel.select("sku_id", "store_id").distinct().count() * panel.select("week").distinct().count()
    summed = panel.groupBy("sku_id", "week").agg(F.sum("units_sold").alias("units"), F.sum("revenue").alias("money"))
    both = summed.join(wb.dense_panel, ["sku_id", "week"], "left")
    assert both.where("units_sold is null or abs(units - units_sold) > 1e-6 or abs(money - revenue) > 1e-3").count() == 0

    figures = ["forecast_lead_time", "forecast_8w", "stock_on_hand", "reorder_point", "safety_stock"]
    scored = stores.score_stores(stores.store_positions(wb.weekly_by_store, wb.inventory, wb.sku_master))
    totals = scored.groupBy("sku_id").agg(*[F.sum(c).alias(f"{c}_sum") for c in figures]).join(wb.seasonal_risk, "sku_id")
    assert totals.count() > 0
    assert totals.where(" or ".join(f"abs({c}_sum - {c}) > 1e-6" for c in figures)).count() == 0


def test_stock_moves_unit_by_unit(spark):
    rows = [  # SKU, store, stockout gap, overstock, units to reorder
        ("S1", "a", -5.0, -1.0, 5), ("S1", "b", -5.0, 3.0, 5), ("S1", "c", 4.9, 9.0, 0), ("S1", "d", 7.0, 2.2, 0), ("S1", "e", 9.0, 0.4, 0),
        ("S2", "a", -3.0, -1.0, 3), ("S3", "a", 8.0, 8.0, 0), ("S4", "a", -2.0, 0.0, 2), ("S4", "b", 6.0, 6.0, 0), ("S5", "a", 0.0, 5.0, 0),
    ]
    scored = spark.createDataFrame([(*r, 2.0) for r in rows], "sku_id string, store_id string, stockout_gap double, overstock_units double, reorder_qty long, cost_price double")
    want = {}
    for sku in {r[0] for r in rows}:
        needs = sorted((-qty, store) for s, store, _, _, qty in rows if s == sku)
        spares = sorted((-int(min(gap, over)), store) for s, store, gap, over, _ in rows if s == sku and min(gap, over) >= 1)
        offered = [store for n, store in spares for _ in range(-n)]
        for k, taker in enumerate(store for n, store in needs for _ in range(-n)):
            move = sku, offered[k] if k < len(offered) else None, taker
            want[move] = want.get(move, 0) + 1
    found = replenishment.replenishment_plan(scored).collect()
    assert {tuple(r)[:3]: r.units for r in found} == want and len(found) == len(want)
    assert all(r.cost_value == 2 * r.units for r in found)


def test_scenarios_move_one_way(wb):
    lead_times, multipliers = [1, 2, 3, 4], [1.0, 1.5, 2.0]
    position = risk.inventory_position(wb.sku_master, wb.inventory, wb.seasonal_forecast)
    demands = risk.lead_time_demands(wb.seasonal_forecast, lead_times)
    rows = evaluation.risk_scenarios(position, demands, wb.flags_or_empty, lead_times, multipliers).collect()
    found = {(r.lead_time_weeks, r.overstock_multiplier): r for r in rows}
    assert len(rows) == len(found) == 12
    skus = wb.sku_master.count()
    assert all(r.reorder_now_skus + r.markdown_clear_skus + r.watch_volatile_skus + r.healthy_skus == skus for r in rows)
    for m in multipliers:
        short = [found[n, m].reorder_now_skus + found[n, m].watch_volatile_skus for n in lead_times]
        assert short == sorted(short)
    for n in lead_times:
        over = [found[n, m].markdown_clear_skus + found[n, m].watch_volatile_skus for m in multipliers]
        assert over == sorted(over, reverse=True)
    usual, summary = found[2, 1.5], evaluation.impact_summary(wb.seasonal_risk).first()
    assert usual.reorder_now_skus == summary.reorder_now_skus and abs(usual.sales_at_risk - summary.sales_at_risk_rupees) < 1e-3


def test_uplift_equals_a_plain_loop(spark):
    first = dt.date(2024, 1, 1)
    weeks = [first + dt.timedelta(weeks=i) for i in range(12)]
    skus = [("S1", "Food", "B1"), ("S2", "food", "B1"), ("S3", None, "B2"), ("S4", "Food", None)]
    sold = {(s, w): float(3 * i + j) for j, (s, _, _) in enumerate(skus) for i, w in enumerate(weeks) if (i + j) % 3}
    sold["S1", weeks[0]] = 1.0
    day = dt.timedelta(days=1)
    plans = [
        ("overlap1", weeks[2], weeks[4] - day, "Category", "Food"), ("overlap2", weeks[3] + 6 * day, weeks[5], "SKU", "S1"),
        ("reversed", weeks[6], weeks[6] - day, "All", "All"), ("all", weeks[8], weeks[8], "All", "anything"), ("brand", weeks[0] - 9 * day, weeks[1], "Brand", "B1"),
        ("never", weeks[0] - 9 * day, weeks[0] - day, "All", "All"), ("unknown", weeks[1], weeks[2], "SKU", "s1"), ("always", weeks[0], weeks[11], "SKU", "S4"),
        ("same", weeks[2], weeks[4], "Category", "Food"),
    ]
    matched = {
        p: {
            (s, w) for s, category, brand in skus for w in weeks
            if start <= end and w <= end and w + 6 * day >= start and (kind == "All" or value == {"SKU": s, "Category": category, "Brand": brand}[kind])
        }
        for p, start, end, kind, value in plans
    }
    covered = set().union(*matched.values())
    free = {s: [sold.get((s, w), 0.0) for w in weeks if (s, w) not in covered] for s, _, _ in skus}
    want = {}
    for p, pairs in matched.items():
        pairs = [(s, w) for s, w in pairs if free[s]]
        during, usual = [sold.get(x, 0.0) for x in pairs], [mean(free[s]) for s, _ in pairs]
        want[p] = (len({s for s, _ in pairs}), len(pairs), *((mean(during), mean(usual), 100 * (mean(during) - mean(usual)) / mean(usual)) if pairs else (None,) * 3))
    assert not free["S4"] and want["always"][1] == 0 and want["all"][0] == 3

    weekly = spark.createDataFrame([(s, w, u) for (s, w), u in sold.items()], "sku_id string, week date, units_sold double")
    master = spark.createDataFrame([(s, s, c, "", b, 1.0, 1.0) for s, c, b in skus], schemas.SKU_MASTER)
    calendar = spark.createDataFrame([(p, p, a, b, 5.0, "", kind, value) for p, a, b, kind, value in plans], schemas.PROMOTIONS)
    found = {r.promo_id: tuple(r)[1:] for r in promotions.promotion_uplift(weekly, master, calendar).collect()}
    assert found.keys() == want.keys()
    for p, values in want.items():
        assert found[p] == pytest.approx(values), p
