"""ARR reports of three small customers, with every figure worked out by hand. All rows are made up for the test."""

from decimal import Decimal

import pytest
from tables import D, account, term, usd_rates, write_tables

from revlens.plans import jobs

Q, Y, END = D(2026, 3, 31), D(2025, 6, 30), D(2026, 6, 30)


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return write_tables(
        spark, str(tmp_path_factory.mktemp("arr")),
        crm_accounts=[account("P", "Parent Co", segment="Enterprise"), account("C", "Child Co", parent="P"), account("L", "Latest Ltd", deleted="True", parent="C"),
                      account("N", "Contestant", domain=None), account("T", "Plain", domain="Example.TEST "), account("X", "Plain", domain=None)],
        fx_rates_daily=[*usd_rates(D(2025, 6, 30), D(2026, 3, 31), END), *usd_rates(END, currency="EUR", rate="2.0"),
                        *usd_rates(D(2025, 6, 30), currency="EUR", rate="1.0")],
        billing_subscriptions=[
            term("p1", "P", D(2025, 1, 1), D(2027, 1, 1), 100, replaced_by="p2"),     # grows from 100 to 150 within the quarter
            term("p2", "P", D(2026, 5, 1), D(2027, 5, 1), 150),
            term("c1", "C", D(2025, 1, 1), D(2026, 6, 30), 40, currency="EUR"),       # ends on the reporting date, so it is gone
            term("l1", "L", D(2024, 1, 1), D(2025, 1, 1), 5),                         # a customer once, and again
            term("l2", "L", D(2026, 4, 1), D(2027, 4, 1), 30),
            term("x1", "X", D(2026, 6, 30), D(2026, 7, 10), 8), term("x2", "X", D(2025, 6, 30), D(2026, 9, 1), 12),
            term("x3", "X", D(2025, 6, 30), D(2026, 4, 1), 20)])


def _rows(df, *columns):
    return {tuple(float(r[c]) if isinstance(r[c], Decimal) else r[c] for c in columns) for r in df.collect()}


def test_boundaries_and_movements(spark, t):
    want = {  # opening, ending, new, expansion, contraction, churn; EUR at 2.0, the rate of the period's end
        (Q, "P"): (100, 150, 0, 50, 0, 0), (Q, "C"): (80, 0, 0, 0, 0, 80), (Q, "L"): (0, 30, 30, 0, 0, 0), (Q, "X"): (32, 20, 0, 0, 12, 0),
        (Y, "P"): (100, 150, 0, 50, 0, 0), (Y, "C"): (80, 0, 0, 0, 0, 80), (Y, "L"): (0, 30, 30, 0, 0, 0), (Y, "X"): (32, 20, 0, 0, 12, 0)}
    sides = ["opening_arr_usd", "ending_arr_usd"]
    kinds = ["new_arr", "expansion_arr", "contraction_arr", "churn_arr"]
    assert _rows(jobs.classify_arr_movement(spark, t), "period_start", "account_id", *sides, *kinds) == {(*k, *v) for k, v in want.items()}
    assert _rows(jobs.boundary_arr(spark, t), "period_start", "account_id", *sides) == {(*k, *v[:2]) for k, v in want.items()}


def test_bridge_retention_and_reactivation(spark, t):
    totals = ["opening_arr_usd", "ending_arr_usd", "new_arr", "expansion_arr", "contraction_arr", "churn_arr", "net_new_arr", "opening_accounts", "ending_accounts"]
    bridge = (212, 200, 30, 50, 12, 80, -12, 3, 3)
    assert _rows(jobs.arr_bridge(spark, t), "period_start", *totals) == {(Q, *bridge), (Y, *bridge)}
    parts = {("Enterprise", 100, 150, 0, 50, 0, 0, 50, 1, 1), ("SMB", 112, 50, 30, 0, 12, 80, -62, 2, 2)}
    assert _rows(jobs.arr_bridge_by_segment(spark, t), "period_start", "segment", *totals) == {(p, *x) for p in (Q, Y) for x in parts}
    for r in jobs.retention_rates(spark, t).collect():
        assert (float(r["opening_arr_usd"]), r["grr"], r["nrr"]) == (212, pytest.approx(120 / 212), pytest.approx(170 / 212))
    split = jobs.arr_reactivation_split(spark, t)
    assert _rows(split, "period_start", "new_logo_arr", "new_logo_accounts", "reactivation_arr", "reactivation_accounts") == {
        (Q, 0, 0, 30, 1), (Y, 0, 0, 30, 1)}


def test_current_arr_along_the_family(spark, t):
    assert _rows(jobs.account_arr(spark, t), "account_id", "arr_usd", "next_contract_event_date", "days_to_contract_event") == {
        ("P", 150, D(2027, 5, 1), 305), ("L", 30, D(2027, 4, 1), 275), ("X", 20, D(2026, 7, 10), 10)}
    assert _rows(jobs.family_arr_rollup(spark, t), "account_id", "root_account_id", "own_arr_usd", "subtree_arr_usd", "subtree_accounts") == {
        ("P", "P", 150, 180, 3), ("C", "P", 0, 30, 2), ("L", "P", 30, 30, 1), ("N", "N", 0, 0, 1), ("T", "T", 0, 0, 1), ("X", "X", 20, 20, 1)}
    names = ["parent_account_id", "parent_account_name", "child_account_id", "child_account_name", "parent_arr_usd", "child_arr_usd"]
    edges = {("P", "Parent Co", "C", "Child Co", 150, 0), ("C", "Child Co", "L", "Latest Ltd", 0, 30)}
    assert _rows(jobs.parent_child_arr(spark, t), *names, "child_is_deleted") == {(*e, e[2] == "L") for e in edges}
    assert _rows(jobs.top_relationships(spark, t, 1), *names, "pair_arr_usd") == {("P", "Parent Co", "C", "Child Co", 150, 0, 150)}


def test_monthly_arr(spark, t):
    monthly = _rows(jobs.arr_account_monthly(spark, t), "account_id", "month_end", "arr_usd", "active_subscription_lines")
    assert monthly == {  # months without a rate at their end have no row
        ("P", Y, 100, 1), ("C", Y, 40, 1), ("X", Y, 32, 2), ("P", Q, 100, 1), ("X", Q, 32, 2), ("P", END, 150, 1), ("L", END, 30, 1), ("X", END, 20, 2)}
    assert _rows(jobs.arr_trend(spark, t), "month_end", "arr_usd", "active_accounts") == {(Y, 172, 3), (Q, 132, 2), (END, 200, 3)}


def test_account_classes_and_dimension(spark, t):
    classes = {("P", False, True), ("C", False, True), ("L", True, False), ("N", True, False), ("T", True, False), ("X", None, None)}
    assert _rows(jobs.classify_accounts(spark, t), "account_id", "is_internal_test", "is_commercial_account") == classes
    dim = {r["account_id"]: r for r in jobs.dim_account(spark, t).collect()}
    assert {(i, r["is_internal_test"], r["is_commercial_account"]) for i, r in dim.items()} == classes
    leaf = dim["L"]
    assert (leaf["parent_account_name"], leaf["root_account_name"], leaf["hierarchy_depth"] - dim["P"]["hierarchy_depth"]) == ("Child Co", "Parent Co", 2)


def test_value_ranges(spark, t):
    assert _rows(jobs.check_value_range(spark, t), "check_name", "violations") == {
        ("subscription_positive_arr", 0), ("arr_snapshot_nonnegative", 0), ("headline_active_arr_positive", 0)}
