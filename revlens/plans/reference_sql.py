"""Reference SQL for reports whose result plain SQL can state exactly.

Each report's SQL lives in `plans/sql/<report>.sql`, written for DuckDB
over the landed source tables registered as views under their own names.
Tests run both engines and compare the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql") and not f.startswith("_"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
