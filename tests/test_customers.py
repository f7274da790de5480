"""Customer definitions, ARR counted three ways and the re-engagement backtest. All rows are made up for the tests."""

import os
from decimal import Decimal

import pytest
from tables import D, TS, account, event, term, usd_rates, write_tables

from revlens.operators import outlook
from revlens.operators.customers import connected_companies
from revlens.plans import jobs
from revlens.plans.warehouse import Warehouse


def _companies_by_walking(accounts):
    """Smallest account of every company, found by repeated passes over all pairs."""
    best = {a.account_id: a.account_id for a in accounts}
    changed = True
    while changed:
        changed = False
        for a in accounts:
            for b in accounts:
                if a.parent_account_id == b.account_id or (a.domain and a.domain == b.domain):
                    low = min(best[a.account_id], best[b.account_id])
                    changed |= best[a.account_id] != low or best[b.account_id] != low
                    best[a.account_id] = best[b.account_id] = low
    return best


def _smallest(rows):
    members = {}
    for r in rows:
        members.setdefault(r.company_id, []).append(r.account_id)
    assert all(company in ids for company, ids in members.items())
    return {a: min(ids) for ids in members.values() for a in ids}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_companies_match_a_walk_over_all_pairs(spark, data_root, folder):
    accounts = Warehouse(spark, os.path.join(data_root, folder)).accounts_clean
    assert _smallest(connected_companies(accounts).collect()) == _companies_by_walking(accounts.collect())


def test_a_long_chain_with_a_loop_is_one_company(spark):
    chain = [(f"A{i:03}", f"A{i + 1:03}" if i < 99 else "A050", None) for i in range(100)]
    alone = [("B1", "GONE", ""), ("B2", "GONE", ""), ("B3", None, None), ("C1", "C1", "c.example"), ("C2", None, "c.example")]
    found = _smallest(connected_companies(spark.createDataFrame(chain + alone, "account_id string, parent_account_id string, domain string")).collect())
    assert found == {a: "A000" for a, _, _ in chain} | {"B1": "B1", "B2": "B2", "B3": "B3", "C1": "C1", "C2": "C1"}


def test_revenue_moving_inside_a_customer_is_no_churn(spark, scratch):
    # P's revenue moves to its child C, and X's to Y of the same domain; U is billed but unknown to the CRM.
    old, new = (D(2025, 7, 1), D(2026, 4, 30)), (D(2026, 5, 1), D(2027, 5, 1))
    t = write_tables(spark, scratch, fx_rates_daily=usd_rates(D(2026, 6, 30)), crm_accounts=[
        account("P", domain="p.example"), account("C", parent="P", domain=None), account("X", domain="x.example"), account("Y", domain="X.example ")],
        billing_subscriptions=[term("1", "P", *old, 100), term("2", "C", *new, 60), term("3", "X", *old, 50), term("4", "Y", *new, 80), term("5", "U", *old, 50)])
    found = {r.definition: tuple(r)[3:] for r in jobs.customer_definition_impact(spark, t, [(D(2026, 3, 31), D(2026, 6, 30))]).collect()}
    assert found == {"account": (3, 2, Decimal(200), 0.0, 0.0), "family": (3, 2, Decimal(200), 0.3, 0.3), "company": (3, 2, Decimal(200), 0.55, 0.7)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_rows_repeat_the_retention_rates(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    rows = jobs.customer_definition_impact(spark, t).collect()
    plain = {r.period_start: (r.opening_arr_usd, r.grr, r.nrr) for r in jobs.retention_rates(spark, t).collect()}
    assert {r.period_start: (r.opening_arr_usd, r.grr, r.nrr) for r in rows if r.definition == "account"} == plain
    assert {(r.period_start, r.opening_arr_usd) for r in rows} == {(p, v[0]) for p, v in plain.items()}


def test_each_disputed_term_has_its_reason(spark, scratch):
    day, past, ahead = D(2026, 6, 30), D(2025, 6, 1), D(2027, 6, 1)
    t = write_tables(spark, scratch, fx_rates_daily=usd_rates(day), billing_subscriptions=[
        term("agreed", "A", past, ahead, 1), term("agreed-out", "A", past, day, 1, status="Expired"),
        term("churned", "A", past, ahead, 2, status="Churned"), term("swapped", "A", past, ahead, 3, replaced_by="next"),
        term("next", "A", day, ahead, 4, currency="XXX", status=None), term("early", "A", D(2026, 7, 1), ahead, 5),
        term("open", "A", past, None, 6), term("over", "A", past, day, None), term("odd", "A", past, ahead, 7, status="active")])
    found = {r[0]: tuple(r)[2:] for r in jobs.arr_reconciliation(spark, t).collect()}
    assert found == {
        "churned": (False, True, True, "status_not_active", 2), "odd": (False, True, True, "status_not_active", 7),
        "next": (False, True, True, "status_not_active", None), "swapped": (True, True, False, "replaced", 3),
        "early": (True, False, False, "not_started", 5), "open": (True, False, False, "no_end_date", 6), "over": (True, False, False, "ended", None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_disputed_terms_explain_the_difference_in_arr(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    rows = jobs.arr_reconciliation(spark, t).collect()
    w = Warehouse(spark, t)
    billed = w.terms.filter("status = 'Active'").join(w.fx.filter("rate_date = date'2026-06-30'").distinct(), "currency")
    by_status = billed.selectExpr("sum(arr * rate_to_usd)").first()[0]
    difference = sum((r.arr_usd or 0) * (r.signed - r.by_status) for r in rows)
    assert jobs.active_arr(spark, t).first().active_arr_usd - by_status == difference


def test_backtest_separates_accounts_by_their_signs(spark, scratch):
    t0 = D(2025, 6, 30)                                     # 180 days later is 2025-12-27
    terms = [term("1", "A", D(2025, 1, 1), D(2025, 12, 27), 100, "EUR"), term("2", "A", D(2025, 12, 1), D(2026, 12, 1), 40, "EUR"),
             term("3", "B", D(2025, 1, 1), D(2025, 9, 1), 10, "EUR"), term("4", "C", D(2025, 1, 1), D(2025, 12, 28), 10, "EUR"),
             term("5", "D", D(2025, 1, 1), D(2025, 9, 1), 10, "XXX"), term("6", "E", D(2025, 1, 1), D(2025, 9, 1), None, "EUR")]
    rates = usd_rates(D(2025, 1, 1), currency="EUR", rate="1.000000") + usd_rates(D(2025, 12, 1), currency="EUR", rate="2.000000")
    seen = [event(f"a{i}", "A", TS(2025, 1 + i % 2, 5), i) for i in range(10)] + [event("a-now", "A", TS(2025, 6, 5), 90)]
    seen += [event(f"b{i}", "B", TS(2025, 1 + i % 2, 5), 100 + i) for i in range(5)] + [event(f"c{i}", "B", TS(2025, 4, 5), 200 + i) for i in range(6)]
    w = Warehouse(spark, write_tables(spark, scratch, billing_subscriptions=terms, fx_rates_daily=rates, product_usage_events=seen))
    health = spark.createDataFrame([("A", "High", D(2025, 5, 1), "1"), ("A", None, D(2025, 7, 1), "2"), ("B", "High", D(2025, 5, 1), "3"),
                                    ("B", "Low", D(2025, 6, 1), "4")], "account_id string, renewal_risk string, snapshot_month date, snapshot_id string")
    found = sorted(tuple(r) for r in outlook.reengagement_backtest(w.terms, w.fx, w.usage_monthly, health, [t0]).collect())
    # B's usage is exactly 0.80 of what it was, which is no fall.
    assert found == [(t0, False, False, 1, 1, Decimal(20), Decimal(0), 0.0), (t0, True, True, 1, 0, Decimal(200), Decimal(80), 0.4)]
