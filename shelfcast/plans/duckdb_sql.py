"""Reference SQL (DuckDB dialect) stating what the planning queries return.

Each ``*_SQL`` constant is one query over the source tables registered as
views under their own names (``sales_transactions``, ``sku_master``, ...).
They are written independently of the Spark operators, as plain
set-based SQL, and the test suite compares the two. Shared steps are CTE
fragments composed into each constant.
"""

from __future__ import annotations

_MISSING = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan', 'n/a', '<NA>', '#N/A')"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"


def _m(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN {_MISSING} THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({_m(col)}, {_NUMBER}) THEN TRY_CAST({col} AS DOUBLE) END"


def _ts(y: str, mo: str, d: str) -> str:
    return (
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', p[{y}]::INT, p[{mo}]::INT, p[{d}]::INT, "
        "coalesce(p[4]::INT, 0), coalesce(p[5]::INT, 0), coalesce(p[6]::INT, 0)), '%Y-%m-%d %H:%M:%S')"
    )


# Raw rows with missing spellings nulled and every value parsed.
TYPED_CTE = f"""
raw_text AS (
  SELECT *, {_m('date')} AS d, regexp_extract_all({_m('date')}, '[0-9]+') AS p
  FROM sales_transactions
),
typed AS (
  SELECT
    date AS date_text,
    CASE
      WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}')
        OR regexp_full_match(d, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}{_TIME}') THEN {_ts('3', '2', '1')}
      WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_TIME}') THEN {_ts('1', '2', '3')}
    END AS date,
    sku_id AS sku_text, store_id AS store_text,
    {_m('sku_id')} AS sku_id, {_m('store_id')} AS store_id,
    {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price,
    {_num('total_value')} AS total_value, {_num('discount_pct')} AS discount_pct,
    {_m('promo_id')} AS promo_id,
    CASE WHEN {_m('promo_id')} IS NULL THEN 0 ELSE 1 END AS promo_flag,
    receipt_id, line_no, ingested_at
  FROM raw_text
)"""

CLEAN_CTE = TYPED_CTE + """,
converted AS (
  SELECT date, sku_id, store_id,
    CASE WHEN quantity > 0 THEN quantity ELSE 0.0 END AS quantity,
    unit_price, total_value, coalesce(discount_pct, 0.0) AS discount_pct,
    promo_id, promo_flag, receipt_id, line_no, ingested_at,
    date_text, sku_text, store_text
  FROM typed
),
deduped AS (
  SELECT DISTINCT date, sku_id, store_id, quantity, unit_price, total_value, discount_pct,
    promo_id, promo_flag, receipt_id, line_no, ingested_at
  FROM converted
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND store_id IS NOT NULL
),
clean_lines AS (
  SELECT date, sku_id, store_id, quantity, unit_price,
    coalesce(total_value, quantity * unit_price * (1 - discount_pct / 100)) AS total_value,
    discount_pct, promo_id, promo_flag, receipt_id, line_no, ingested_at
  FROM deduped
)"""

WEEKLY_CTE = CLEAN_CTE + """,
weekly AS (
  SELECT sku_id, CAST(date_trunc('week', date) AS DATE) AS week,
    sum(quantity) AS units_sold, coalesce(sum(total_value), 0.0) AS revenue,
    avg(unit_price) AS avg_price, avg(promo_flag)::DOUBLE AS promo_rate
  FROM clean_lines GROUP BY 1, 2
),
bounds AS (SELECT min(week) AS lo, max(week) AS hi FROM weekly),
calendar AS (
  SELECT CAST(g.w AS DATE) AS week, CAST(datediff('day', b.lo, CAST(g.w AS DATE)) // 7 AS INTEGER) AS t
  FROM bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY) AS g(w)
)"""

_W = "PARTITION BY sku_id ORDER BY week"


def _roll(n: int) -> str:
    frame = f"OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return (
        f"CASE WHEN count(units_sold) {frame} = {n} THEN avg(units_sold) {frame} END AS roll_mean_{n},\n"
        f"    CASE WHEN count(units_sold) {frame} = {n} THEN stddev_samp(units_sold) {frame} END AS roll_std_{n}"
    )


DENSE_CTE = WEEKLY_CTE + f""",
spine AS (
  SELECT s.sku_id, c.week, c.t, s.category, s.subcategory, s.unit_price, s.cost_price, s.brand
  FROM sku_master s CROSS JOIN calendar c
),
joined AS (
  SELECT sp.*, coalesce(w.units_sold, 0.0) AS units_sold, coalesce(w.revenue, 0.0) AS revenue,
    w.avg_price AS raw_price, coalesce(w.promo_rate, 0.0) AS promo_rate
  FROM spine sp LEFT JOIN weekly w ON w.sku_id = sp.sku_id AND w.week = sp.week
),
dense_panel AS (
  SELECT sku_id, week, units_sold, revenue,
    coalesce(
      last_value(raw_price IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(raw_price IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ) AS avg_price,
    promo_rate, category, subcategory, unit_price, cost_price, brand,
    CAST(weekofyear(week) AS INTEGER) AS week_num, CAST(month(week) AS INTEGER) AS month,
    CAST(year(week) AS INTEGER) AS year, t
  FROM joined
),
featured AS (
  SELECT *,
    lag(units_sold, 1) OVER ({_W}) AS lag_1, lag(units_sold, 2) OVER ({_W}) AS lag_2,
    lag(units_sold, 4) OVER ({_W}) AS lag_4, lag(units_sold, 13) OVER ({_W}) AS lag_13,
    lag(units_sold, 26) OVER ({_W}) AS lag_26, lag(units_sold, 52) OVER ({_W}) AS lag_52,
    {_roll(4)},
    {_roll(13)},
    {_roll(52)}
  FROM dense_panel
),
trimmed AS (SELECT * FROM featured WHERE lag_52 IS NOT NULL),
codes AS (
  SELECT 'category' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT category AS v FROM trimmed WHERE category IS NOT NULL)
  UNION ALL
  SELECT 'subcategory', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
    FROM (SELECT DISTINCT subcategory AS v FROM trimmed WHERE subcategory IS NOT NULL)
  UNION ALL
  SELECT 'brand', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
    FROM (SELECT DISTINCT brand AS v FROM trimmed WHERE brand IS NOT NULL)
  UNION ALL
  SELECT 'sku_id', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
    FROM (SELECT DISTINCT sku_id AS v FROM trimmed WHERE sku_id IS NOT NULL)
),
panel AS (
  SELECT tr.*,
    coalesce(c1.code, -1) AS category_code, coalesce(c2.code, -1) AS subcategory_code,
    coalesce(c3.code, -1) AS brand_code, coalesce(c4.code, -1) AS sku_id_code
  FROM trimmed tr
  LEFT JOIN codes c1 ON c1.column_name = 'category' AND c1.value = tr.category
  LEFT JOIN codes c2 ON c2.column_name = 'subcategory' AND c2.value = tr.subcategory
  LEFT JOIN codes c3 ON c3.column_name = 'brand' AND c3.value = tr.brand
  LEFT JOIN codes c4 ON c4.column_name = 'sku_id' AND c4.value = tr.sku_id
),
panel_bounds AS (SELECT min(week) AS first_week, max(week) AS last_week FROM panel),
origins AS (
  SELECT CAST(last_week - 7 * k AS DATE) AS origin FROM panel_bounds, (VALUES (30), (22), (14)) v(k)
),
test_rows AS (
  SELECT o.origin, p.* FROM origins o JOIN panel p ON p.week >= o.origin AND p.week < o.origin + 56
)"""

FORECAST_CTE = DENSE_CTE + """,
seasonal AS (
  SELECT s.sku_id, CAST(b.hi + CAST(7 * h.h AS INTEGER) AS DATE) AS week, coalesce(w.units_sold, 0.0) AS forecast_units
  FROM sku_master s CROSS JOIN bounds b CROSS JOIN range(1, 9) AS h(h)
  LEFT JOIN weekly w ON w.sku_id = s.sku_id AND w.week = CAST(b.hi + CAST(7 * h.h - 364 AS INTEGER) AS DATE)
)"""

RISK_CTE = FORECAST_CTE + """,
lead AS (
  SELECT sku_id,
    coalesce(sum(CASE WHEN week <= (SELECT min(week) FROM seasonal) + 7 THEN forecast_units END), 0.0) AS forecast_lead_time,
    sum(forecast_units) AS forecast_8w
  FROM seasonal GROUP BY sku_id
),
inv AS (
  SELECT sku_id, coalesce(sum(stock_on_hand), 0.0) AS stock_on_hand, coalesce(sum(reorder_point), 0.0) AS reorder_point,
    coalesce(sum(safety_stock), 0.0) AS safety_stock, count(*) AS store_rows
  FROM inventory_snapshot GROUP BY sku_id
),
position AS (
  SELECT s.sku_id, s.sku_name, s.category, coalesce(s.unit_price, 0.0) AS unit_price, coalesce(s.cost_price, 0.0) AS cost_price,
    coalesce(i.stock_on_hand, 0.0) AS stock_on_hand, coalesce(i.reorder_point, 0.0) AS reorder_point,
    coalesce(i.safety_stock, 0.0) AS safety_stock, coalesce(l.forecast_lead_time, 0.0) AS forecast_lead_time,
    coalesce(l.forecast_8w, 0.0) AS forecast_8w
  FROM sku_master s LEFT JOIN inv i ON i.sku_id = s.sku_id LEFT JOIN lead l ON l.sku_id = s.sku_id
),
gaps AS (
  SELECT *, stock_on_hand - (forecast_lead_time + safety_stock) AS stockout_gap,
    stock_on_hand - 1.5 * forecast_8w AS overstock_units,
    CASE WHEN forecast_8w > 0 THEN stock_on_hand / forecast_8w ELSE 'Infinity'::DOUBLE END AS coverage_weeks
  FROM position
),
acted AS (
  SELECT *, CASE
      WHEN stockout_gap < 0 AND overstock_units > 0 AND coverage_weeks > 1.5 THEN 'Watch / volatile'
      WHEN stockout_gap < 0 THEN 'Reorder now'
      WHEN overstock_units > 0 AND coverage_weeks > 1.5 THEN 'Markdown / clear'
      ELSE 'Healthy' END AS action
  FROM gaps
),
risk AS (
  SELECT sku_id, sku_name, category, unit_price, cost_price, stock_on_hand, reorder_point, safety_stock,
    forecast_lead_time, forecast_8w, stockout_gap, overstock_units, coverage_weeks, action,
    CASE WHEN action = 'Watch / volatile' THEN 'High' WHEN action = 'Healthy' THEN 'Low' ELSE 'Medium' END AS risk_level,
    greatest(-stockout_gap, 0.0) * unit_price AS sales_at_risk,
    greatest(overstock_units, 0.0) * cost_price AS locked_capital,
    CAST(round_even(greatest(-stockout_gap, 0.0), 0) AS BIGINT) AS reorder_qty
  FROM acted
),
flag_sets AS (
  SELECT sku_id, array_to_string(list_sort(list_distinct(list(flag))), '|') AS flag, count(*) AS label_rows
  FROM sku_inventory_flags GROUP BY sku_id
),
labelled AS (
  SELECT r.sku_id, r.action, r.risk_level, coalesce(f.flag, 'NONE') AS flag
  FROM risk r LEFT JOIN flag_sets f ON f.sku_id = r.sku_id
)"""

_RISK_COLS = (
    "sku_id, sku_name, category, unit_price, cost_price, stock_on_hand, reorder_point, safety_stock, "
    "forecast_lead_time, forecast_8w, stockout_gap, overstock_units, coverage_weeks, action, risk_level, "
    "sales_at_risk, locked_capital, reorder_qty"
)
_QUEUE_COLS = (
    "sku_id, sku_name, category, stock_on_hand, forecast_lead_time, forecast_8w, risk_level, action, "
    "reorder_qty, sales_at_risk, locked_capital"
)
_RISK_ORDER = "risk_level ASC, sales_at_risk DESC, locked_capital DESC, sku_id ASC"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


TYPED_SALES_LINES_SQL = _with(
    TYPED_CTE,
    "SELECT date_text, date, quantity, unit_price, total_value, discount_pct, promo_flag, receipt_id, line_no, ingested_at FROM typed",
)
CLEAN_SALES_SQL = _with(CLEAN_CTE, "SELECT * FROM clean_lines")
SALES_REJECTS_SQL = _with(
    CLEAN_CTE,
    """
SELECT date_text AS date, sku_text AS sku_id, store_text AS store_id, receipt_id, line_no, ingested_at,
  CASE WHEN date IS NULL THEN 'bad_date' WHEN sku_id IS NULL THEN 'missing_sku' ELSE 'missing_store' END AS reason
FROM converted WHERE date IS NULL OR sku_id IS NULL OR store_id IS NULL
UNION ALL
SELECT date_text, sku_text, store_text, receipt_id, line_no, ingested_at, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY date, sku_id, store_id, quantity, unit_price, total_value, discount_pct,
    promo_id, promo_flag, receipt_id, line_no, ingested_at) AS rn
  FROM converted WHERE date IS NOT NULL AND sku_id IS NOT NULL AND store_id IS NOT NULL
) WHERE rn > 1""",
)
UNKNOWN_SKU_SALES_SQL = _with(
    CLEAN_CTE,
    """
SELECT sku_id, count(*) AS lines, sum(quantity) AS units, coalesce(sum(total_value), 0.0) AS revenue,
  CAST(min(date) AS DATE) AS first_date, CAST(max(date) AS DATE) AS last_date
FROM clean_lines WHERE sku_id NOT IN (SELECT sku_id FROM sku_master) GROUP BY sku_id""",
)
MERGE_SALES_CORRECTIONS_SQL = _with(
    CLEAN_CTE,
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY ingested_at DESC) AS rn FROM clean_lines) WHERE rn = 1",
)
LATE_SALES_BY_WEEK_SQL = _with(
    CLEAN_CTE,
    """
SELECT week, count(*) AS lines,
  count(*) FILTER (WHERE ingested_at >= week_end) AS late_lines,
  count(*) FILTER (WHERE ingested_at >= week_end + INTERVAL 14 DAY) AS very_late_lines,
  CAST(coalesce(max(CASE WHEN ingested_at >= week_end THEN floor(epoch(ingested_at - week_end) / 86400) END), 0) AS INTEGER) AS max_delay_days
FROM (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week,
        CAST(CAST(date_trunc('week', date) AS DATE) + 7 AS TIMESTAMP) AS week_end FROM clean_lines)
GROUP BY week""",
)
WEEKLY_SKU_SALES_SQL = _with(WEEKLY_CTE, "SELECT * FROM weekly")
WEEK_CALENDAR_SQL = _with(WEEKLY_CTE, "SELECT week, t FROM calendar")
DENSE_SKU_WEEK_PANEL_SQL = _with(DENSE_CTE, "SELECT * FROM dense_panel")
PANEL_LAG_FEATURES_SQL = _with(DENSE_CTE, "SELECT sku_id, week, lag_1, lag_2, lag_4, lag_13, lag_26, lag_52 FROM featured")
PANEL_ROLLING_FEATURES_SQL = _with(
    DENSE_CTE,
    "SELECT sku_id, week, roll_mean_4, roll_std_4, roll_mean_13, roll_std_13, roll_mean_52, roll_std_52 FROM featured",
)
BUILD_WEEKLY_PANEL_SQL = _with(DENSE_CTE, "SELECT * FROM panel")
SKU_CATEGORY_CODES_SQL = _with(DENSE_CTE, "SELECT column_name, value, code FROM codes")
DATA_QUALITY_SUMMARY_SQL = _with(
    DENSE_CTE,
    """
SELECT count(*) AS sales_rows_after_cleaning,
  strftime(min(date), '%Y-%m-%d') AS sales_min_date, strftime(max(date), '%Y-%m-%d') AS sales_max_date,
  count(DISTINCT sku_id) AS unique_skus, count(DISTINCT store_id) AS unique_stores,
  (SELECT count(*) FROM sales_transactions) - count(*) AS duplicate_rows_removed,
  count(*) FILTER (WHERE promo_id IS NULL) AS missing_promo_id_rows,
  (SELECT count(*) FROM panel) AS weekly_panel_rows,
  (SELECT count(*) FROM inventory_snapshot) AS inventory_rows,
  (SELECT count(*) FROM sku_inventory_flags) AS flag_rows
FROM clean_lines""",
)
SEASONAL_NAIVE_FORECAST_SQL = _with(FORECAST_CTE, "SELECT sku_id, week, forecast_units FROM seasonal")
BASELINE_BACKTEST_SQL = _with(
    DENSE_CTE,
    """
SELECT strftime(o.origin, '%Y-%m-%d') AS origin, 8 AS horizon_weeks, count(t.week) AS rows_tested,
  coalesce(sum(t.units_sold), 0.0) AS actual_units, coalesce(sum(abs(t.units_sold - t.lag_52)), 0.0) AS abs_error,
  coalesce(sum(abs(t.units_sold - t.lag_52)), 0.0) / greatest(coalesce(sum(t.units_sold), 0.0), 1e-9) AS baseline_wape
FROM origins o LEFT JOIN test_rows t ON t.origin = o.origin GROUP BY o.origin""",
)
BACKTEST_FOLD_SIZES_SQL = _with(
    DENSE_CTE,
    """
SELECT o.origin,
  (SELECT count(*) FROM panel p WHERE p.week < o.origin) AS train_rows,
  (SELECT min(week) FROM panel p WHERE p.week < o.origin) AS train_first_week,
  (SELECT count(*) FROM test_rows t WHERE t.origin = o.origin) AS test_rows,
  (SELECT min(week) FROM test_rows t WHERE t.origin = o.origin) AS test_first_week,
  (SELECT max(week) FROM test_rows t WHERE t.origin = o.origin) AS test_last_week
FROM origins o""",
)
BASELINE_WAPE_BY_CATEGORY_SQL = _with(
    DENSE_CTE,
    """
SELECT strftime(origin, '%Y-%m-%d') AS origin, category, count(*) AS rows_tested, sum(units_sold) AS actual_units,
  sum(abs(units_sold - lag_52)) / greatest(sum(units_sold), 1e-9) AS baseline_wape
FROM test_rows GROUP BY origin, category""",
)
SKU_BASELINE_ERRORS_SQL = _with(
    DENSE_CTE,
    """
SELECT sku_id, count(*) AS rows_tested, sum(units_sold) AS actual_units, sum(abs(units_sold - lag_52)) AS abs_error,
  sum(abs(units_sold - lag_52)) / greatest(sum(units_sold), 1e-9) AS wape
FROM test_rows GROUP BY sku_id""",
)
SKU_DEMAND_HISTORY_SQL = _with(
    DENSE_CTE,
    """
SELECT s.sku_id, (SELECT last_week FROM panel_bounds) AS last_week,
  coalesce((SELECT list(p.units_sold ORDER BY p.week) FROM panel p
            WHERE p.sku_id = s.sku_id AND p.week > (SELECT last_week FROM panel_bounds) - 364), []::DOUBLE[]) AS history
FROM sku_master s""",
)
RECENT_ACTUALS_SQL = _with(
    DENSE_CTE,
    "SELECT sku_id, week, units_sold AS actual FROM panel WHERE week > (SELECT last_week FROM panel_bounds) - 280",
)
ACTUAL_VS_FORECAST_SQL = _with(
    FORECAST_CTE,
    """
SELECT coalesce(a.sku_id, f.sku_id) AS sku_id, coalesce(a.week, f.week) AS week, a.actual, f.forecast_units AS forecast
FROM (SELECT sku_id, week, units_sold AS actual FROM panel WHERE week > (SELECT last_week FROM panel_bounds) - 280) a
FULL OUTER JOIN seasonal f ON a.sku_id = f.sku_id AND a.week = f.week""",
)
SEASONAL_RISK_SCORE_SQL = _with(RISK_CTE, f"SELECT {_RISK_COLS} FROM risk ORDER BY {_RISK_ORDER}")
INVENTORY_POSITION_SQL = _with(RISK_CTE, "SELECT * FROM position")
INVENTORY_ROLLUP_SQL = _with(RISK_CTE, "SELECT * FROM inv")
LEAD_TIME_DEMAND_SQL = _with(RISK_CTE, "SELECT * FROM lead")
SKU_FLAG_SETS_SQL = _with(RISK_CTE, "SELECT * FROM flag_sets")
LABELLED_RISK_SQL = _with(RISK_CTE, "SELECT * FROM labelled")


def _recall(match: str) -> str:
    cond = {
        "exact": "flag = '{label}'",
        "contains": "list_contains(string_split(flag, '|'), '{label}')",
    }[match]
    parts = []
    for label, action in (("STOCKOUT_RISK", "Reorder now"), ("SLOW_MOVER", "Markdown / clear")):
        c = cond.format(label=label)
        parts.append(
            f"SELECT '{label}' AS ground_truth, count(*) FILTER (WHERE {c}) AS n_flagged_skus, "
            f"count(*) FILTER (WHERE {c} AND action IN ('{action}', 'Watch / volatile')) AS detected_action_or_watch "
            "FROM labelled WHERE (SELECT count(*) FROM sku_inventory_flags) > 0"
        )
    union = "\nUNION ALL\n".join(parts)
    return (
        "SELECT ground_truth, n_flagged_skus, detected_action_or_watch, "
        "CASE WHEN n_flagged_skus > 0 THEN detected_action_or_watch / n_flagged_skus ELSE 0.0 END AS recall "
        f"FROM ({union})"
    )


SEASONAL_FLAG_RECALL_SQL = _with(RISK_CTE, _recall("exact"))
FLAG_RECALL_CONTAINS_SQL = _with(RISK_CTE, _recall("contains"))
_ACTION_COUNTS = """
  count(*) FILTER (WHERE action = 'Reorder now') AS reorder_now_skus,
  count(*) FILTER (WHERE action = 'Markdown / clear') AS markdown_clear_skus,
  count(*) FILTER (WHERE action = 'Watch / volatile') AS watch_volatile_skus,
  count(*) FILTER (WHERE action = 'Healthy') AS healthy_skus"""
SEASONAL_IMPACT_SUMMARY_SQL = _with(
    RISK_CTE,
    f"""
SELECT coalesce(sum(sales_at_risk), 0.0) AS sales_at_risk_rupees, coalesce(sum(locked_capital), 0.0) AS locked_capital_rupees,
{_ACTION_COUNTS},
  8 AS forecast_horizon_weeks, 2 AS lead_time_proxy_weeks
FROM risk""",
)
CATEGORY_IMPACT_SUMMARY_SQL = _with(
    RISK_CTE,
    f"""
SELECT category, count(*) AS skus, sum(sales_at_risk) AS sales_at_risk, sum(locked_capital) AS locked_capital,
{_ACTION_COUNTS}
FROM risk GROUP BY category""",
)
LIST_CATEGORIES_SQL = _with(RISK_CTE, "SELECT DISTINCT category FROM risk WHERE category IS NOT NULL ORDER BY category")
CATEGORY_RISK_ROWS_SQL = _with(RISK_CTE, f"SELECT {_RISK_COLS} FROM risk")
DECISION_QUEUE_SQL = _with(
    RISK_CTE,
    f"SELECT CAST(row_number() OVER (ORDER BY {_RISK_ORDER}) AS INTEGER) AS rank, {_QUEUE_COLS} FROM risk ORDER BY rank LIMIT 200",
)
SEVERITY_DECISION_QUEUE_SQL = _with(
    RISK_CTE,
    "SELECT CAST(row_number() OVER (ORDER BY CASE risk_level WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, "
    f"sales_at_risk DESC, locked_capital DESC, sku_id) AS INTEGER) AS rank, {_QUEUE_COLS} FROM risk ORDER BY rank LIMIT 200",
)
DECISION_QUEUE_PER_CATEGORY_SQL = _with(
    RISK_CTE,
    f"SELECT * FROM (SELECT CAST(row_number() OVER (PARTITION BY category ORDER BY {_RISK_ORDER}) AS INTEGER) AS rank, "
    f"{_QUEUE_COLS} FROM risk) WHERE rank <= 200",
)
DECISION_GRID_SQL = _with(
    RISK_CTE,
    "SELECT sku_id, sku_name, category, forecast_lead_time, stock_on_hand, sales_at_risk, action, forecast_8w, coverage_weeks FROM risk",
)
CATEGORY_SKU_LIST_SQL = _with(RISK_CTE, "SELECT sku_id FROM risk ORDER BY sku_id")
REORDER_NOW_LIST_SQL = _with(
    RISK_CTE,
    "SELECT sku_id, sku_name, category, stock_on_hand, safety_stock, forecast_lead_time, reorder_qty, sales_at_risk "
    "FROM risk WHERE action = 'Reorder now' ORDER BY sales_at_risk DESC, sku_id",
)
SERVICE_HEALTH_SQL = _with(RISK_CTE, "SELECT 'ok' AS status, count(DISTINCT sku_id) AS skus FROM risk")
RISK_LOOKUP_SQL = _with(
    RISK_CTE,
    """
SELECT q.sku_id, r.sku_id IS NOT NULL AS found, r.action, r.risk_level, r.reorder_qty, r.sales_at_risk, r.stock_on_hand
FROM (SELECT DISTINCT sku_id FROM score_requests WHERE sku_id IS NOT NULL) q LEFT JOIN risk r ON r.sku_id = q.sku_id""",
)
_FORECAST_LISTS = """
lists AS (
  SELECT sku_id, CAST(count(*) AS INTEGER) AS horizon_weeks,
    list({'week': strftime(week, '%Y-%m-%d'), 'forecast_units': forecast_units} ORDER BY week) AS forecast
  FROM seasonal GROUP BY sku_id
)"""
FORECAST_LOOKUP_SQL = _with(
    RISK_CTE + "," + _FORECAST_LISTS,
    "SELECT * FROM lists WHERE sku_id IN (SELECT sku_id FROM score_requests)",
)
SCORE_SKU_REQUESTS_SQL = _with(
    RISK_CTE + "," + _FORECAST_LISTS,
    """
SELECT request_id, requested_at, sku_id,
  CASE WHEN NOT valid THEN 'invalid' WHEN ok THEN 'ok' ELSE 'unknown' END AS status,
  CASE WHEN ok THEN action END AS action, CASE WHEN ok THEN risk_level END AS risk_level,
  CASE WHEN ok THEN reorder_qty END AS reorder_qty, CASE WHEN ok THEN sales_at_risk END AS sales_at_risk,
  CASE WHEN ok THEN locked_capital END AS locked_capital, CASE WHEN ok THEN horizon_weeks END AS horizon_weeks,
  CASE WHEN ok THEN forecast END AS forecast
FROM (
  SELECT q.request_id, q.requested_at, q.sku_id, r.action, r.risk_level, r.reorder_qty, r.sales_at_risk, r.locked_capital,
    l.horizon_weeks, l.forecast,
    coalesce(length(q.sku_id) >= 3, FALSE) AS valid,
    coalesce(length(q.sku_id) >= 3, FALSE) AND r.sku_id IS NOT NULL AND l.sku_id IS NOT NULL AS ok
  FROM score_requests q LEFT JOIN risk r ON r.sku_id = q.sku_id LEFT JOIN lists l ON l.sku_id = q.sku_id
)""",
)
LOAD_SKU_MASTER_SQL = "SELECT sku_id, sku_name, category, subcategory, brand, unit_price, cost_price FROM sku_master"
LOAD_STORE_MASTER_SQL = "SELECT store_id, store_name, city, store_type, opening_date FROM store_master"
LOAD_PROMOTIONS_SQL = (
    "SELECT promo_id, promo_name, start_date, end_date, discount_pct, promo_type, target_type, target_value, "
    "end_date >= start_date AS valid_window FROM promotions"
)
LOAD_INVENTORY_SNAPSHOT_SQL = "SELECT sku_id, store_id, stock_on_hand, reorder_point, safety_stock FROM inventory_snapshot"
LOAD_INVENTORY_FLAGS_SQL = "SELECT sku_id, flag FROM sku_inventory_flags"

_EXPORT = "date, sku_id, store_id, quantity, unit_price, total_value, discount_pct, promo_id, promo_flag"
IMPORT_SALES_CSV_SQL = _with(
    CLEAN_CTE,
    f"""
SELECT date, sku_id, store_id, quantity, unit_price,
  coalesce(total_value, quantity * unit_price * (1 - discount_pct / 100)) AS total_value, discount_pct, promo_id, promo_flag
FROM (SELECT DISTINCT {_EXPORT} FROM converted WHERE date IS NOT NULL AND sku_id IS NOT NULL AND store_id IS NOT NULL)""",
)
SKU_PLANNING_CARDS_SQL = _with(
    RISK_CTE,
    """
SELECT r.sku_id, sku_name, category, action, risk_level, reorder_qty, stock_on_hand, coverage_weeks, sales_at_risk, locked_capital,
  (SELECT coalesce(list({'week': p.week, 'actual': p.units_sold} ORDER BY p.week), []) FROM panel p
   WHERE p.sku_id = r.sku_id AND p.week > (SELECT last_week FROM panel_bounds) - 280) AS actuals,
  (SELECT list({'week': f.week, 'forecast_units': f.forecast_units} ORDER BY f.week) FROM seasonal f WHERE f.sku_id = r.sku_id) AS forecast
FROM risk r""",
)

STORE_CTE = FORECAST_CTE + """,
pairs AS (
  SELECT sku_id, store_id FROM (SELECT sku_id, store_id FROM clean_lines UNION SELECT sku_id, store_id FROM inventory_snapshot)
  WHERE sku_id IN (SELECT sku_id FROM sku_master)
),
store_weeks AS (
  SELECT sku_id, store_id, CAST(date_trunc('week', date) AS DATE) AS week, sum(quantity) AS units, coalesce(sum(total_value), 0.0) AS revenue
  FROM clean_lines GROUP BY ALL
),
store_panel AS (
  SELECT p.sku_id, p.store_id, c.week, coalesce(s.units, 0.0) AS units_sold, coalesce(s.revenue, 0.0) AS revenue
  FROM pairs p CROSS JOIN calendar c LEFT JOIN store_weeks s ON s.sku_id = p.sku_id AND s.store_id = p.store_id AND s.week = c.week
)"""
SKU_STORE_WEEK_PANEL_SQL = _with(STORE_CTE, "SELECT * FROM store_panel")
SCORE_STORE_INVENTORY_RISK_SQL = _with(
    STORE_CTE,
    f"""
SELECT sku_id, store_id, sku_name, category, unit_price, cost_price, stock_on_hand, reorder_point, safety_stock, forecast_lead_time, forecast_8w,
  stockout_gap, overstock_units, coverage_weeks, action,
  CASE WHEN action = 'Watch / volatile' THEN 'High' WHEN action = 'Healthy' THEN 'Low' ELSE 'Medium' END AS risk_level,
  greatest(-stockout_gap, 0.0) * unit_price AS sales_at_risk, greatest(overstock_units, 0.0) * cost_price AS locked_capital,
  CAST(round_even(greatest(-stockout_gap, 0.0), 0) AS BIGINT) AS reorder_qty
FROM (
  SELECT *, CASE WHEN stockout_gap < 0 AND overstock_units > 0 AND coverage_weeks > 1.5 THEN 'Watch / volatile' WHEN stockout_gap < 0 THEN 'Reorder now'
    WHEN overstock_units > 0 AND coverage_weeks > 1.5 THEN 'Markdown / clear' ELSE 'Healthy' END AS action
  FROM (
    SELECT *, stock_on_hand - forecast_lead_time - safety_stock AS stockout_gap, stock_on_hand - 1.5 * forecast_8w AS overstock_units,
      CASE WHEN forecast_8w > 0 THEN stock_on_hand / forecast_8w ELSE 'Infinity'::DOUBLE END AS coverage_weeks
    FROM (
      SELECT p.sku_id, p.store_id, m.sku_name, m.category, coalesce(m.unit_price, 0.0) AS unit_price, coalesce(m.cost_price, 0.0) AS cost_price,
        coalesce(i.stock_on_hand, 0.0) AS stock_on_hand, coalesce(i.reorder_point, 0.0) AS reorder_point, coalesce(i.safety_stock, 0.0) AS safety_stock,
        (SELECT coalesce(sum(units_sold), 0.0) FROM store_panel s, bounds b WHERE s.sku_id = p.sku_id AND s.store_id = p.store_id
         AND s.week BETWEEN b.hi - 357 AND b.hi - 350) AS forecast_lead_time,
        (SELECT coalesce(sum(units_sold), 0.0) FROM store_panel s, bounds b WHERE s.sku_id = p.sku_id AND s.store_id = p.store_id
         AND s.week BETWEEN b.hi - 357 AND b.hi - 308) AS forecast_8w
      FROM pairs p JOIN sku_master m ON m.sku_id = p.sku_id
      LEFT JOIN (SELECT sku_id, store_id, sum(stock_on_hand) AS stock_on_hand, sum(reorder_point) AS reorder_point, sum(safety_stock) AS safety_stock
                 FROM inventory_snapshot GROUP BY ALL) i ON i.sku_id = p.sku_id AND i.store_id = p.store_id
    )
  )
)
ORDER BY {_RISK_ORDER}, store_id""",
)
PROMOTION_UPLIFT_SQL = _with(
    DENSE_CTE,
    """,
matches AS (
  SELECT p.promo_id, d.sku_id, d.week, d.units_sold FROM promotions p JOIN dense_panel d
  ON p.start_date <= p.end_date AND d.week <= p.end_date AND d.week + 6 >= p.start_date AND (p.target_type = 'All'
    OR p.target_type = 'Category' AND p.target_value = d.category OR p.target_type = 'Brand' AND p.target_value = d.brand
    OR p.target_type = 'SKU' AND p.target_value = d.sku_id)
),
bases AS (
  SELECT d.sku_id, avg(d.units_sold) AS base FROM dense_panel d
  WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.sku_id = d.sku_id AND m.week = d.week) GROUP BY d.sku_id
)
SELECT p.promo_id, count(DISTINCT m.sku_id) AS skus, count(m.sku_id) AS sku_weeks, avg(m.units_sold) AS promo_weekly_units,
  avg(m.base) AS base_weekly_units, CASE WHEN avg(m.base) <> 0 THEN 100 * (avg(m.units_sold) - avg(m.base)) / avg(m.base) END AS uplift_pct
FROM promotions p LEFT JOIN (SELECT * FROM matches JOIN bases USING (sku_id)) m ON m.promo_id = p.promo_id GROUP BY p.promo_id""",
).replace("\n,\nmatches", ",\nmatches")


def _scenario(lead_time: int, multiplier: float) -> str:
    """Figures under one assumption, by the rules of the risk table with that lead time and multiplier."""
    return f"""
SELECT {lead_time} AS lead_time_weeks, {multiplier}::DOUBLE AS overstock_multiplier, {_ACTION_COUNTS},
  coalesce(sum(greatest(-gap, 0.0) * unit_price), 0.0) AS sales_at_risk, coalesce(sum(greatest(over, 0.0) * cost_price), 0.0) AS locked_capital,
  coalesce(count(*) FILTER (WHERE flag = 'STOCKOUT_RISK' AND action IN ('Reorder now', 'Watch / volatile')) / nullif(count(*) FILTER (WHERE flag = 'STOCKOUT_RISK'), 0), 0) AS stockout_recall,
  coalesce(count(*) FILTER (WHERE flag = 'STOCKOUT_RISK' AND action IN ('Reorder now', 'Watch / volatile')) / nullif(count(*) FILTER (WHERE action IN ('Reorder now', 'Watch / volatile')), 0), 0) AS stockout_precision,
  coalesce(count(*) FILTER (WHERE flag = 'SLOW_MOVER' AND action IN ('Markdown / clear', 'Watch / volatile')) / nullif(count(*) FILTER (WHERE flag = 'SLOW_MOVER'), 0), 0) AS slow_mover_recall,
  coalesce(count(*) FILTER (WHERE flag = 'SLOW_MOVER' AND action IN ('Markdown / clear', 'Watch / volatile')) / nullif(count(*) FILTER (WHERE action IN ('Markdown / clear', 'Watch / volatile')), 0), 0) AS slow_mover_precision
FROM (
  SELECT *, CASE WHEN gap < 0 AND over > 0 THEN 'Watch / volatile' WHEN gap < 0 THEN 'Reorder now' WHEN over > 0 THEN 'Markdown / clear' ELSE 'Healthy' END AS action
  FROM (
    SELECT p.*, f.flag, p.stock_on_hand - p.forecast_8w * {multiplier} AS over, p.stock_on_hand - p.safety_stock
      - coalesce((SELECT sum(forecast_units) FROM seasonal s WHERE s.sku_id = p.sku_id AND s.week <= (SELECT hi FROM bounds) + {7 * lead_time}), 0.0) AS gap
    FROM position p LEFT JOIN flag_sets f ON f.sku_id = p.sku_id
  )
)"""


RISK_ASSUMPTION_SCENARIOS_SQL = _with(RISK_CTE, "\nUNION ALL\n".join(_scenario(n, m) for n in (1, 2, 3, 4) for m in (1.0, 1.5, 2.0)))

PLAN_STORE_REPLENISHMENT_SQL = f"""WITH store_risk AS ({SCORE_STORE_INVENTORY_RISK_SQL}),
amounts AS (
  SELECT sku_id, store_id, cost_price, reorder_qty AS need,
    CASE WHEN stockout_gap > 0 AND overstock_units > 0 THEN CAST(floor(least(stockout_gap, overstock_units)) AS BIGINT) ELSE 0 END AS spare
  FROM store_risk
),
needs AS (SELECT *, sum(need) OVER (PARTITION BY sku_id ORDER BY need DESC, store_id) AS stop FROM amounts WHERE need > 0),
spares AS (SELECT *, sum(spare) OVER (PARTITION BY sku_id ORDER BY spare DESC, store_id) AS stop FROM amounts WHERE spare > 0),
moved AS (
  SELECT n.sku_id, s.store_id AS from_store_id, n.store_id AS to_store_id, least(n.stop, s.stop) - greatest(n.stop - n.need, s.stop - s.spare) AS units, n.cost_price
  FROM needs n JOIN spares s ON s.sku_id = n.sku_id
),
bought AS (
  SELECT n.sku_id, NULL, n.store_id, n.stop - greatest(n.stop - n.need, coalesce((SELECT sum(spare) FROM spares s WHERE s.sku_id = n.sku_id), 0)), n.cost_price
  FROM needs n
)
SELECT sku_id, from_store_id, to_store_id, CAST(units AS BIGINT) AS units, CAST(units AS BIGINT) * cost_price AS cost_value
FROM (SELECT * FROM moved UNION ALL SELECT * FROM bought) WHERE units > 0
"""
FIND_SILENT_PRODUCTS_SQL = _with(
    STORE_CTE,
    """,
sales AS (SELECT *, lag(week) OVER (PARTITION BY sku_id, store_id ORDER BY week) AS before FROM store_panel WHERE units_sold > 0),
rhythm AS (
  SELECT sku_id, store_id, min(week) AS first_sale_week, max(week) AS last_sale_week, count(*) AS sale_weeks,
    CAST(coalesce(max(datediff('day', before, week) // 7 - 1), 0) AS INTEGER) AS longest_gap
  FROM sales GROUP BY ALL
),
silent AS (
  SELECT r.sku_id, r.store_id, last_sale_week, CAST(datediff('day', last_sale_week, (SELECT hi FROM bounds)) // 7 AS INTEGER) AS silent_weeks, longest_gap,
    (SELECT avg(units_sold) FROM store_panel p WHERE p.sku_id = r.sku_id AND p.store_id = r.store_id AND p.week BETWEEN first_sale_week AND last_sale_week) AS usual,
    coalesce((SELECT sum(stock_on_hand) FROM inventory_snapshot i WHERE i.sku_id = r.sku_id AND i.store_id = r.store_id), 0.0) AS stock_on_hand,
    (SELECT count(*) FROM rhythm o WHERE o.sku_id = r.sku_id AND o.last_sale_week > r.last_sale_week) AS other_stores
  FROM rhythm r WHERE sale_weeks >= 10
)
SELECT sku_id, store_id, last_sale_week, silent_weeks, longest_gap, silent_weeks * usual AS missed_units, stock_on_hand, other_stores,
  CASE WHEN other_stores = 0 THEN 'discontinued' WHEN stock_on_hand <= 0 THEN 'empty shelf' ELSE 'unsold stock' END AS status
FROM silent WHERE silent_weeks > longest_gap""",
).replace("\n,\nsales", ",\nsales")
AUDIT_PROMOTION_SALES_SQL = _with(
    CLEAN_CTE,
    """,
audited AS (
  SELECT l.promo_id, l.quantity, p.promo_id IS NULL AS missing,
    coalesce(CAST(l.date AS DATE) NOT BETWEEN p.start_date AND p.end_date, false) AS untimely,
    p.promo_id IS NOT NULL AND NOT coalesce(p.target_type = 'All' OR (p.target_type = 'SKU' AND p.target_value = l.sku_id), false)
      AND NOT coalesce((p.target_type = 'Category' AND p.target_value = m.category), false)
      AND NOT coalesce((p.target_type = 'Brand' AND p.target_value = m.brand), false) AS misaimed,
    coalesce(l.discount_pct <> p.discount_pct, false) AS mispriced
  FROM clean_lines l LEFT JOIN promotions p ON p.promo_id = l.promo_id LEFT JOIN sku_master m ON m.sku_id = l.sku_id WHERE l.promo_id IS NOT NULL
)
SELECT promo_id, count(quantity) AS lines, coalesce(sum(quantity), 0.0) AS units, count(*) FILTER (WHERE missing) AS unknown_lines,
  count(*) FILTER (WHERE untimely) AS outside_window_lines, count(*) FILTER (WHERE misaimed) AS wrong_target_lines,
  count(*) FILTER (WHERE mispriced) AS wrong_discount_lines, count(*) FILTER (WHERE NOT (missing OR untimely OR misaimed OR mispriced)) AS valid_lines
FROM (SELECT promo_id FROM promotions UNION SELECT promo_id FROM audited) LEFT JOIN audited USING (promo_id) GROUP BY promo_id""",
).replace("\n,\naudited", ",\naudited")
REPORT_MONTHLY_SALES_SQL = _with(
    CLEAN_CTE,
    """,
placed AS (
  SELECT CAST(date_trunc('month', l.date) AS DATE) AS month, m.category, s.city, l.quantity, l.total_value, l.receipt_id
  FROM clean_lines l LEFT JOIN sku_master m ON m.sku_id = l.sku_id LEFT JOIN store_master s ON s.store_id = l.store_id
),
totals AS (
  SELECT month, grouping(category) = 1 AS all_categories, category, grouping(city) = 1 AS all_cities, city, count(*) AS lines,
    sum(quantity) AS units, coalesce(sum(total_value), 0.0) AS revenue, count(DISTINCT receipt_id) AS receipts
  FROM placed GROUP BY GROUPING SETS ((month, category, city), (month, category), (month, city), (month))
)
SELECT t.*, CASE WHEN b.revenue > 0 THEN t.revenue / b.revenue END AS revenue_ratio
FROM totals t LEFT JOIN totals b ON b.month = t.month - INTERVAL 12 MONTH AND b.all_categories = t.all_categories AND b.all_cities = t.all_cities
  AND b.category IS NOT DISTINCT FROM t.category AND b.city IS NOT DISTINCT FROM t.city""",
).replace("\n,\nplaced", ",\nplaced")


BY_QUERY = {
    "typed_sales_lines": TYPED_SALES_LINES_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "sales_rejects": SALES_REJECTS_SQL,
    "unknown_sku_sales": UNKNOWN_SKU_SALES_SQL,
    "merge_sales_corrections": MERGE_SALES_CORRECTIONS_SQL,
    "late_sales_by_week": LATE_SALES_BY_WEEK_SQL,
    "weekly_sku_sales": WEEKLY_SKU_SALES_SQL,
    "week_calendar": WEEK_CALENDAR_SQL,
    "dense_sku_week_panel": DENSE_SKU_WEEK_PANEL_SQL,
    "panel_lag_features": PANEL_LAG_FEATURES_SQL,
    "panel_rolling_features": PANEL_ROLLING_FEATURES_SQL,
    "sku_category_codes": SKU_CATEGORY_CODES_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "seasonal_naive_forecast": SEASONAL_NAIVE_FORECAST_SQL,
    "sku_demand_history": SKU_DEMAND_HISTORY_SQL,
    "recent_actuals": RECENT_ACTUALS_SQL,
    "actual_vs_forecast": ACTUAL_VS_FORECAST_SQL,
    "inventory_position": INVENTORY_POSITION_SQL,
    "inventory_rollup": INVENTORY_ROLLUP_SQL,
    "lead_time_demand": LEAD_TIME_DEMAND_SQL,
    "sku_flag_sets": SKU_FLAG_SETS_SQL,
    "labelled_risk": LABELLED_RISK_SQL,
    "seasonal_flag_recall": SEASONAL_FLAG_RECALL_SQL,
    "flag_recall_contains": FLAG_RECALL_CONTAINS_SQL,
    "seasonal_impact_summary": SEASONAL_IMPACT_SUMMARY_SQL,
    "category_impact_summary": CATEGORY_IMPACT_SUMMARY_SQL,
    "list_categories": LIST_CATEGORIES_SQL,
    "category_risk_rows": CATEGORY_RISK_ROWS_SQL,
    "decision_queue": DECISION_QUEUE_SQL,
    "decision_queue_per_category": DECISION_QUEUE_PER_CATEGORY_SQL,
    "severity_decision_queue": SEVERITY_DECISION_QUEUE_SQL,
    "decision_grid": DECISION_GRID_SQL,
    "category_sku_list": CATEGORY_SKU_LIST_SQL,
    "reorder_now_list": REORDER_NOW_LIST_SQL,
    "service_health": SERVICE_HEALTH_SQL,
    "risk_lookup": RISK_LOOKUP_SQL,
    "forecast_lookup": FORECAST_LOOKUP_SQL,
    "score_sku_requests": SCORE_SKU_REQUESTS_SQL,
    "load_sku_master": LOAD_SKU_MASTER_SQL,
    "load_store_master": LOAD_STORE_MASTER_SQL,
    "load_promotions": LOAD_PROMOTIONS_SQL,
    "load_inventory_snapshot": LOAD_INVENTORY_SNAPSHOT_SQL,
    "load_inventory_flags": LOAD_INVENTORY_FLAGS_SQL,
    "sku_store_week_panel": SKU_STORE_WEEK_PANEL_SQL,
    "promotion_uplift": PROMOTION_UPLIFT_SQL,
    "risk_assumption_scenarios": RISK_ASSUMPTION_SCENARIOS_SQL,
    "plan_store_replenishment": PLAN_STORE_REPLENISHMENT_SQL,
    "find_silent_products": FIND_SILENT_PRODUCTS_SQL,
    "audit_promotion_sales": AUDIT_PROMOTION_SALES_SQL,
    "report_monthly_sales": REPORT_MONTHLY_SALES_SQL,
}
