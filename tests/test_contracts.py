"""Every table contract must find a violation planted for it (made-up rows), and pass on clean rows."""

from decimal import Decimal

from tables import D, TS, account, deal, event, move, term, usd_rates, write_tables

from revlens.plans import jobs


def _planted(spark, folder):
    return write_tables(
        spark, folder,
        crm_users=[{"user_id": "U1", "full_name": "A", "email": "a@x.example", "role": "Sales Manager",
                    "manager_user_id": None, "region": "AMER", "team": "SMB", "hire_date": D(2020, 1, 1), "is_active": "True"},
                   {"user_id": " ", "full_name": "B", "email": "b@x.example", "role": "Account Executive",
                    "manager_user_id": "U1", "region": "AMER", "team": "SMB", "hire_date": D(2020, 1, 1), "is_active": "True"}],
        crm_accounts=[account("A"), account("A"), account("B", parent="C"), account("C", parent="B")],
        crm_opportunities=[deal("O1", "Z", D(2026, 1, 1), D(2026, 2, 1), 10, "False", "True", "1-Discovery"),
                           deal("O2", "A", D(2026, 1, 1), D(2026, 2, 1), 10, "True", "False", "4-Negotiation")],
        crm_opportunity_stage_history=[move("H1", "O9", "2-Qualified", TS(2026, 1, 2)), move("H1", "O9", "2-Qualified", TS(2026, 1, 2))],
        billing_subscriptions=[term("S1", "A", D(2026, 1, 1), D(2027, 1, 1), 0, replaced_by="S9"),
                               term("S2", "A", D(2026, 2, 1), D(2027, 2, 1), 10),
                               term("S3", "Q", D(2026, 5, 1), D(2026, 4, 1), 10, product="API Access")],
        fx_rates_daily=usd_rates(D(2026, 6, 30)) + usd_rates(D(2026, 6, 30)),
        product_usage_events=[event("E1", "Z", TS(2026, 1, 1), 1)],
        cs_health_pages=[{"request": "x/cursor_001.json", "extract_id": "x", "page": 1, "page_size": 25, "next_cursor": None,
                          "results": [{"snapshot_id": "S1", "account_id": "Z", "snapshot_month": D(2026, 1, 1),
                                       "health_score": 1.0, "csm_user_id": "U7", "renewal_risk": "High", "open_tickets": 0}],
                          "error": None, "status": 200, "retry_after_seconds": None, "retry_url": None,
                          "received_at": TS(2026, 7, 1)}])


def test_each_contract_catches_its_planted_defect(spark, scratch):
    t = _planted(spark, scratch)
    r = {x["check_name"]: x for x in jobs.contract_report(spark, t).collect()}
    assert len(r) == 32
    must_fail = ["users_key_not_null", "accounts_unique_key", "stage_history_unique_key", "fx_unique_key",
                 "opportunity_account_fk", "history_opportunity_fk", "usage_account_fk", "cs_account_fk", "cs_csm_fk",
                 "replacement_fk", "subscription_positive_arr", "subscription_valid_effective_interval",
                 "no_effective_subscription_overlap", "closed_won_flag_stage_consistency",
                 "closed_lost_flag_stage_consistency", "hierarchy_resolves_every_account", "subscription_account_fk"]
    for name in must_fail:
        assert r[name]["status"] == "fail", name
    assert r["accounts_key_not_null"]["status"] == "pass"


def test_overlap_counts_pairs(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")], billing_subscriptions=[
        term("S1", "A", D(2026, 1, 1), D(2026, 6, 1), 1), term("S2", "A", D(2026, 2, 1), D(2026, 3, 1), 1),
        term("S3", "A", D(2026, 2, 15), D(2026, 7, 1), 1), term("S4", "A", D(2026, 7, 1), D(2026, 8, 1), 1),
        term("S5", "A", D(2026, 9, 1), None, 1)])
    v = jobs.check_no_overlap(spark, t).collect()[0]["violations"]
    # S1-S2, S1-S3, S2-S3 overlap; S3 and S4 only touch; S5 has no end
    assert v == 3


def test_clean_rows_pass(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")],
                     billing_subscriptions=[term("S1", "A", D(2026, 1, 1), D(2027, 1, 1), Decimal("10"))],
                     fx_rates_daily=usd_rates(D(2026, 6, 30)))
    r = {x["check_name"]: x["status"] for x in jobs.contract_report(spark, t).collect()}
    assert all(s == "pass" for s in r.values()), r
