"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TABLES = ["shop_orders", "order_lines", "catalog_products", "shoppers", "holiday_dates", "tuning_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def mismatches(spark_df, con, sql: str, limit: int = 5) -> list:
    """Row differences between the Spark frame and the SQL result,
    compared by column name as multisets (empty list: equal)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    cols = spark_df.columns
    if sorted(cols) != sorted(names):
        return [f"columns differ: spark {cols} sql {names}"]
    got = [tuple(_norm(r[c]) for c in names) for r in spark_df.collect()]
    if len(got) != len(want):
        return [f"row counts differ: spark {len(got)} sql {len(want)}"]
    got.sort(key=_key)
    want.sort(key=_key)
    out = []
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            out.append(f"spark {g}\n  sql {w}")
            if len(out) >= limit:
                break
    return out
