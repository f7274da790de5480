"""Physical-plan guarantees: no pair-forming joins or row-at-a-time Python, filters reach the scans."""

import inspect
import os

import pytest

from revlens.plans import jobs

REPORTS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                 if f.__module__ == jobs.__name__ and not n.startswith("_") and not n.endswith("_from"))
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_pairs_or_row_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    bad = {}
    for name in REPORTS:
        plan = _plan(getattr(jobs, name)(spark, tables))
        hits = [k for k in FORBIDDEN if k in plan]
        if hits:
            bad[name] = hits
    assert not bad, bad


@pytest.mark.parametrize("name,pushed", [
    ("active_arr", "LessThanOrEqual(term_start_date,2026-06-30)"),
    ("active_arr", "EqualTo(rate_date,2026-06-30)"),
    ("arr_account_monthly", "In(rate_date, [2025-06-30"),
])
def test_filters_reach_the_scan(spark, data_root, name, pushed):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert pushed in _plan(df)
