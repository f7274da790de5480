"""Stage velocity, the open-deals bridge, the billing reconciliation and audit findings. All rows are made up for the tests."""

import os
from decimal import Decimal

import pytest
from tables import D, TS, account, deal, move, term, usd_rates, write_tables

from revlens.plans import jobs


def test_stays_add_up_over_reentry_and_stay_open(spark, scratch):
    t = write_tables(
        spark, scratch, crm_accounts=[account("A", segment="SMB"), account("B", segment=" ")],
        crm_opportunities=[deal("back", "A", D(2026, 1, 1), D(2026, 9, 1), 10), deal("won", "A", D(2026, 1, 1), D(2026, 2, 20), 10, "True", "True"),
                           deal("renewal", "A", D(2026, 1, 1), D(2026, 9, 1), 10, kind="Renewal"), deal("other", "B", D(2026, 1, 1), D(2026, 9, 1), 10)],
        crm_opportunity_stage_history=[
            move("1", "back", "1-Discovery", TS(2026, 1, 1, 23)), move("2", "back", "2-Qualified", TS(2026, 1, 3, 1)),
            move("2", "back", "2-Qualified", TS(2026, 1, 3, 1)), move("3", "back", "1-Discovery", TS(2026, 6, 20)),
            move("4", "back", "3-Proposal", TS(2026, 7, 1)),                         # after the cut-off
            move("5", "won", "1-Discovery", TS(2026, 2, 10)), move("6", "won", "5-Closed Won", TS(2026, 2, 15)),
            move("7", "won", "1-Discovery", TS(2026, 3, 1)),                         # after it closed
            move("8", "renewal", "1-Discovery", TS(2026, 1, 1)), move("9", "other", "1-Discovery", TS(2026, 6, 30))])
    got = {(r["segment"], str(r["entry_quarter"]), r["stage_name"][0]): (r["deals"], r["avg_days"], r["median_days"], r["still_in_stage"])
           for r in jobs.pipeline_velocity(spark, t).collect()}
    assert got == {("SMB", "2026-01-01", "1"): (2, 8.5, 8.5, 1),            # 2 + 10 days and 5 days
                   ("SMB", "2026-01-01", "2"): (1, 168.0, 168.0, 0), (None, "2026-04-01", "1"): (1, 0.0, 0.0, 1)}


def test_bridge_revalues_every_quarter(spark, scratch):
    euro = [{"rate_date": d, "currency": "EUR", "rate_to_usd": Decimal(r)} for d, r in
            ((D(2025, 7, 1), "1.1"), (D(2025, 12, 30), "1.2"), (D(2026, 6, 30), "1.5"))]
    t = write_tables(
        spark, scratch, crm_accounts=[account("A")], fx_rates_daily=[*euro, *usd_rates(D(2025, 1, 1))],
        crm_opportunities=[deal("a", "A", D(2025, 8, 1), D(2026, 5, 1), 100, "True", "True", currency="EUR"),
                           deal("b", "A", D(2025, 8, 2), D(2026, 9, 1), 10, currency="EUR"), deal("c", "A", D(2026, 6, 1), D(2026, 6, 2), 7, "True"),
                           deal("d", "A", D(2026, 6, 30), D(2026, 9, 1), -5), deal("e", "A", D(2026, 7, 1), D(2026, 9, 1), 3)])
    rows = [tuple(float(x) if isinstance(x, Decimal) else x for x in r[1:]) for r in jobs.open_deals_bridge(spark, t).collect()]
    assert rows == [(D(2025, 9, 30), 0, 121, 0, 0, 121, 0, 2, 0, 0, 2), (D(2025, 12, 31), 132, 0, 0, 0, 132, 2, 0, 0, 0, 2),
                    (D(2026, 3, 31), 132, 0, 0, 0, 132, 2, 0, 0, 0, 2), (D(2026, 6, 30), 165, 7, 150, 7, 15, 2, 2, 1, 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bridge_rows_add_up(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    rows = jobs.open_deals_bridge(spark, t).collect()
    for r in rows:
        for unit in ("deals", "usd"):
            assert r[f"opening_{unit}"] + r[f"created_{unit}"] - r[f"won_{unit}"] - r[f"lost_{unit}"] == r[f"ending_{unit}"]
    assert all(a["ending_deals"] == b["opening_deals"] for a, b in zip(rows, rows[1:], strict=False))
    assert rows[-1]["ending_deals"] == jobs.open_deal_value(spark, t).first()["open_opportunities"]


def test_each_term_and_won_deal_gets_one_reason(spark, scratch):
    day = D(2026, 1, 1), D(2027, 1, 1)
    terms = [term(s, a, *day, 5) | {"source_opportunity_id": o} for s, a, o in (
        ("S1", "A", "won"), ("S2", "A", " won "), ("S3", "B", "won"), ("S4", "A", " "), ("S5", "A", "gone"), ("S6", "A", "open"), ("S7", None, "nobody"))]
    t = write_tables(spark, scratch, billing_subscriptions=terms, crm_opportunities=[
        deal("won", "A", *day, 9, "True", "True"), deal("open", "A", *day, 9), deal("unbilled", "A", *day, 9, "True", "True"),
        deal("nobody", None, *day, 9, "True", "True")])
    got = {(r["subscription_id"], r["opportunity_id"]): (r["status"], r["arr"], r["amount"]) for r in jobs.crm_billing_reconciliation(spark, t).collect()}
    assert got == {("S1", "won"): ("matched", 5, 9), ("S2", "won"): ("matched", 5, 9), ("S3", "won"): ("other_account", 5, 9),
                   ("S4", None): ("no_deal", 5, None), ("S5", "gone"): ("unknown_deal", 5, None), ("S6", "open"): ("not_won", 5, 9),
                   ("S7", "nobody"): ("other_account", 5, 9), (None, "unbilled"): ("not_billed", None, 9)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_findings_sum_to_the_audit(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    rows = jobs.audit_findings(spark, t).collect()
    sums = {}
    for r in rows:
        assert r["affected_rows"] > 0
        sums[r["issue"]] = sums.get(r["issue"], 0) + r["affected_rows"]
    assert sums == {r["issue"]: r["affected_rows"] for r in jobs.audit_report(spark, t).collect() if r["affected_rows"]}
    assert len({(r["issue"], r["record_id"]) for r in rows}) == len(rows)
