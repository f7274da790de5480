"""Helpers that run a report in Spark and its reference SQL in DuckDB and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("crm_users", "crm_accounts", "crm_opportunities", "crm_opportunity_stage_history", "billing_subscriptions",
          "fx_rates_daily", "product_usage_events", "cs_health_pages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def compare(spark_rows, spark_cols, duck_rel, ordered: bool = False) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    d_cols = [c[0] for c in duck_rel.description]
    d_rows = duck_rel.fetchall()
    problems = []
    if list(spark_cols) != d_cols:
        problems.append(f"columns differ: {list(spark_cols)} vs {d_cols}")
        return problems
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs sql {len(d)}")
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(spark_cols, a, b):
            if not _close(x, y):
                problems.append(f"row {i} column {c}: spark {x!r} vs sql {y!r}")
                break
        if len(problems) > 8:
            break
    return problems
