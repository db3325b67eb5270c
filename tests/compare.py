"""Run a query in Spark and its reference SQL in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("export_files", "meal_log", "workout_log", "scale_readings", "report_pages", "lab_store",
          "nutrition_store", "activity_store", "body_store")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    return tuple("" if v is None else (f"{v:.4f}" if isinstance(v, float) else repr(v)) for v in row)


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = [tuple(norm(v) for v in r) for r in res.fetchall()]
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"columns missing from Spark result: {missing}"]
    got = [tuple(norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(same(x, y) for x, y in zip(g, e)):
            problems.append(f"spark {g}\n   sql  {e}")
            if len(problems) >= limit:
                break
    if problems:
        problems.insert(0, f"columns {cols}")
    return problems
