"""Churn forecast: nothing from the future enters, and it beats the average. Terms built here are made up for the tests."""

import os
from decimal import Decimal

import pytest
from tables import D, account, term, usd_rates, write_tables

from revlens.operators.churn import training_dates
from revlens.plans import jobs
from revlens.sources.tables import read_table

LATER = {"billing_subscriptions": "term_start_date", "fx_rates_daily": "rate_date", "product_usage_events": "event_ts",
         "cs_health_pages": "received_at", "crm_accounts": None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_rows_change_no_earlier_forecast(spark, data_root, scratch, folder):
    t = os.path.join(data_root, folder)
    for name, day in LATER.items():
        rows = read_table(spark, t, name)
        rows = rows if day is None else rows.filter(f"date({day}) <= date'2025-12-31'")
        rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    def forecast(tables):
        return {r.account_id: (r.arr_usd, r.p_churn) for r in jobs.churn_forecast(spark, tables).filter("snapshot_date = '2025-12-31'").collect()}

    known = forecast(scratch)
    assert known and forecast(t) == known


def test_beats_the_average_on_accounts_it_has_not_seen(spark, data_root):
    rows = jobs.churn_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    past = [r for r in rows if r.snapshot_date == D(2025, 12, 31)]
    share = sum(r.churned for r in past) / len(past)
    assert sum((r.p_churn - r.churned) ** 2 for r in past) < 0.85 * sum((share - r.churned) ** 2 for r in past)
    assert all(r.churned is None and 0 <= r.p_churn <= 1 for r in rows if r not in past)


def test_outcome_and_arr_by_hand(spark, scratch):
    ends = D(2026, 6, 29)                                  # 180 days after the past date
    t = write_tables(spark, scratch, crm_accounts=[account("A"), account("B")], fx_rates_daily=usd_rates(D(2025, 12, 1), currency="EUR", rate="2.000000"),
                     billing_subscriptions=[
        term("1", "A", D(2025, 12, 1), ends, 10, "EUR"), term("2", "A", ends, D(2027, 1, 1), 0, "EUR"), term("3", "B", D(2025, 12, 1), D(2026, 6, 30), 5, "EUR"),
        term("4", "B", D(2025, 12, 1), ends, 7, "XXX"), term("5", "C", D(2025, 12, 1), D(2027, 1, 1), None, "EUR"), term("6", "D", D(2026, 1, 1), ends, 5, "EUR")])
    rows = jobs.churn_forecast(spark, t).collect()
    assert {r.account_id: (r.arr_usd, r.churned) for r in rows} == {"A": (Decimal(20), True), "B": (Decimal(10), False)}
    assert all(r.p_churn == 0.5 for r in rows)             # no earlier accounts to learn from


def test_no_terms_give_no_forecast(spark, scratch):
    assert jobs.churn_forecast(spark, write_tables(spark, scratch)).count() == 0


def test_training_ends_where_outcomes_are_unknown():
    assert training_dates(D(2025, 12, 31), 180, 2) == [D(2025, 6, 30), D(2025, 5, 31)]
    assert training_dates(D(2025, 12, 27), 180, 1) == [D(2025, 6, 30)] and training_dates(D(2025, 12, 26), 180, 1) == [D(2025, 5, 31)]
