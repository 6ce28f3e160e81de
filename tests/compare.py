"""Result comparison helpers: Spark rows against DuckDB rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "liquor_invoices",
    "store_directory",
    "product_catalog",
    "vendor_registry",
    "county_codes",
    "cluster_results",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in (_norm(v) for v in row))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows_, ordered: bool = False) -> None:
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows_]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs:\n spark  {a}\n duckdb {b}"
