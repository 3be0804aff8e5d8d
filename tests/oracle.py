"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "sales_transactions", "sku_master", "store_master", "promotions",
    "inventory_snapshot", "sku_inventory_flags", "score_requests",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, source_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols, expected = duckdb_rows(source_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return [f"columns differ: spark={got_cols} sql={cols}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        problems.append(f"row count spark={len(got)} sql={len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        if not close(g, w):
            problems.append(f"spark={g}\n  sql={w}")
            if len(problems) > 5:
                break
    return problems
