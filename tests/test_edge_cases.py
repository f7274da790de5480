"""Hand-computed cases for the subtle rules: half-open terms, amendments, FX policies,
close-date repair, stage fallbacks, redeliveries, name matching, hierarchy and labels."""

from decimal import Decimal

import pytest
from tables import D, TS, account, deal, event, move, term, usd_rates, write_tables

from revlens.operators import account_view
from revlens.plans import jobs


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_half_open_terms(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A"), account("B")],
                     billing_subscriptions=[term("S1", "A", D(2025, 6, 30), D(2026, 6, 30), 100),
                                            term("S2", "B", D(2026, 6, 30), D(2027, 6, 30), 200)],
                     fx_rates_daily=usd_rates(D(2026, 6, 30)))
    r = rows(jobs.account_arr(spark, t))
    assert [(x["account_id"], x["arr_usd"]) for x in r] == [("B", Decimal("200"))]


def test_amendment_clips_at_successor(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")],
                     billing_subscriptions=[term("S1", "A", D(2026, 1, 1), D(2027, 1, 1), 100, replaced_by="S2"),
                                            term("S2", "A", D(2026, 7, 15), D(2027, 7, 15), 150)],
                     fx_rates_daily=usd_rates(D(2026, 6, 30), D(2026, 7, 31)))
    assert rows(jobs.active_arr(spark, t, D(2026, 6, 30)))[0]["active_arr_usd"] == 100
    assert rows(jobs.active_arr(spark, t, D(2026, 7, 31)))[0]["active_arr_usd"] == 150
    eff = {r["subscription_id"]: r["effective_end_date"] for r in rows(jobs.effective_terms(spark, t))}
    assert eff == {"S1": D(2026, 7, 15), "S2": D(2027, 7, 15)}


def _bridge_tables(spark, scratch):
    subs = []
    for aid, s, e in [("A", 0, 50), ("B", 100, 130), ("C", 100, 60), ("D", 80, 0), ("E", 20, 20)]:
        if s:
            subs.append(term(f"{aid}1", aid, D(2026, 1, 1), D(2026, 4, 1), s))
        if e:
            subs.append(term(f"{aid}2", aid, D(2026, 4, 1), D(2027, 1, 1), e))
    return write_tables(spark, scratch, crm_accounts=[account(a) for a in "ABCDE"], billing_subscriptions=subs,
                        fx_rates_daily=usd_rates(D(2026, 3, 31), D(2026, 6, 30), D(2025, 6, 30)))


def test_arr_bridge_and_retention(spark, scratch):
    t = _bridge_tables(spark, scratch)
    b = {r["period_start"]: r for r in rows(jobs.arr_bridge(spark, t))}[D(2026, 3, 31)]
    assert (b["new_arr"], b["expansion_arr"], b["contraction_arr"], b["churn_arr"], b["net_new_arr"]) == (50, 30, 40, 80, -40)
    assert b["opening_arr_usd"] + b["new_arr"] + b["expansion_arr"] - b["contraction_arr"] - b["churn_arr"] == b["ending_arr_usd"]
    r = {x["period_start"]: x for x in rows(jobs.retention_rates(spark, t))}[D(2026, 3, 31)]
    assert r["grr"] == pytest.approx(0.6) and r["nrr"] == pytest.approx(0.7)


def test_constant_currency_boundaries(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A", currency="EUR")],
                     billing_subscriptions=[term("S1", "A", D(2026, 1, 1), D(2027, 1, 1), 100, currency="EUR")],
                     fx_rates_daily=usd_rates(D(2026, 3, 31), currency="EUR", rate="1.0")
                     + usd_rates(D(2026, 6, 30), currency="EUR", rate="1.2"))
    b = {r["period_start"]: r for r in rows(jobs.boundary_arr(spark, t))}[D(2026, 3, 31)]
    assert b["opening_arr_usd"] == 120 and b["ending_arr_usd"] == 120


def test_fx_gap_uses_latest_earlier_rate(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A", currency="EUR")],
                     crm_opportunities=[deal("O1", "A", D(2026, 5, 1), D(2026, 6, 2), 100, "True", "True", "5-Closed Won", currency="EUR"),
                                        deal("O2", "A", D(2026, 5, 1), D(2026, 5, 31), 100, "True", "True", "5-Closed Won", currency="EUR")],
                     fx_rates_daily=usd_rates(D(2026, 6, 1), currency="EUR", rate="1.1")
                     + usd_rates(D(2026, 6, 3), currency="EUR", rate="1.3"))
    r = {x["opportunity_id"]: x["amount_usd_at_close"] for x in rows(jobs.opportunity_amount_usd_at_close(spark, t))}
    assert r == {"O1": Decimal("110"), "O2": None}


def test_close_date_repair_and_unrepairable(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")],
                     crm_opportunities=[deal("O1", "A", D(2026, 5, 10), D(2026, 5, 1), 10, "True", "True", "5-Closed Won"),
                                        deal("O2", "A", D(2026, 5, 10), D(2026, 5, 1), 10, "True", "True", "5-Closed Won")],
                     crm_opportunity_stage_history=[move("H1", "O1", "5-Closed Won", TS(2026, 5, 20, 9))],
                     fx_rates_daily=usd_rates(D(2026, 6, 30)))
    r = {x["opportunity_id"]: x for x in rows(jobs.resolve_close_dates(spark, t))}
    assert r["O1"]["resolved_close_date"] == D(2026, 5, 20) and r["O1"]["state_closed_date"] == D(2026, 5, 20)
    assert r["O2"]["resolved_close_date"] is None and r["O2"]["state_closed_date"] is None
    assert "O2" in {x["opportunity_id"] for x in rows(jobs.open_opportunities(spark, t))}
    snaps = rows(jobs.forecast_deal_snapshots(spark, t))
    assert "O2" not in {x["opportunity_id"] for x in snaps}


def test_stage_fallbacks_and_midnight(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")],
                     crm_opportunities=[deal("O1", "A", D(2026, 1, 1), D(2026, 9, 1), 10, stage="3-Proposal"),
                                        deal("O2", "A", D(2026, 1, 1), D(2026, 9, 1), 10, stage="3-Proposal"),
                                        deal("O3", "A", D(2026, 1, 1), D(2026, 9, 1), 10, stage="2-Qualified")],
                     crm_opportunity_stage_history=[move("H1", "O2", "3-Proposal", TS(2026, 7, 2, 9)),
                                                    move("H2", "O3", "2-Qualified", TS(2026, 6, 30, 9))],
                     fx_rates_daily=usd_rates(D(2026, 6, 30)))
    s = {x["opportunity_id"]: x["stage_asof"] for x in rows(jobs.stage_asof(spark, t))}
    assert s == {"O1": "3-Proposal", "O2": "1-Discovery", "O3": "2-Qualified"}
    f = {x["opportunity_id"]: x["stage_asof"] for x in rows(jobs.snapshot_features(spark, t))
         if x["snapshot_date"] == D(2026, 6, 30)}
    assert f["O3"] == "1-Discovery"


def test_negative_won_deal_counts_in_win_rate_not_bookings(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A")],
                     crm_opportunities=[deal("O1", "A", D(2026, 4, 1), D(2026, 5, 1), -10, "True", "True", "5-Closed Won"),
                                        deal("O2", "A", D(2026, 4, 1), D(2026, 5, 1), 20, "True", "True", "5-Closed Won")],
                     fx_rates_daily=usd_rates(D(2026, 5, 1), D(2026, 6, 30)))
    w = rows(jobs.win_rate(spark, t))[0]
    assert (w["wins"], w["decisions"]) == (2, 2)
    b = rows(jobs.bookings_won(spark, t))[0]
    assert (b["new_business_won_usd"], b["won_deals"]) == (Decimal("20"), 1)


def test_redelivery_keeps_first_received(spark, scratch):
    t = write_tables(spark, scratch, product_usage_events=[
        event("E1", "A", TS(2026, 1, 1, 10), 5, session="late"), event("E1", "A", TS(2026, 1, 1, 10), 2, session="first"),
        event("E2", " A", TS(2026, 7, 2, 10), 3, email=" B@X.example ")])
    r = {x["event_id"]: x for x in rows(jobs.dedupe_events(spark, t))}
    assert r["E1"]["session_id"] == "first" and r["E1"]["ingest_seq"] == 2
    assert r["E2"]["account_id"] == "A" and r["E2"]["user_email"] == "b@x.example" and r["E2"]["is_future_event"]


def test_name_match_substring_and_word(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A", "Latest Ltd"), account("B", "Demo Account"),
                                                   account("C", "Plain Co", domain=None)])
    sub = {x["account_id"]: x for x in rows(jobs.classify_accounts(spark, t))}
    word = {x["account_id"]: x for x in rows(jobs.classify_accounts(spark, t, match="word"))}
    assert sub["A"]["is_internal_test"] and not word["A"]["is_internal_test"]
    assert sub["B"]["is_internal_test"] and word["B"]["is_internal_test"]
    assert sub["C"]["is_commercial_account"] is None and word["C"]["is_commercial_account"] is True


def test_hierarchy_and_cycles(spark, scratch):
    t = write_tables(spark, scratch, crm_accounts=[account("A"), account("B", parent="A"), account("C", parent="B"),
                                                   account("X", parent="Y"), account("Y", parent="X"),
                                                   account("A1"), account("A10", parent="A1")],
                     fx_rates_daily=usd_rates(D(2026, 6, 30)))
    h = {x["account_id"]: x for x in rows(jobs.account_hierarchy(spark, t))}
    assert {k: v["hierarchy_depth"] for k, v in h.items()} == {"A": 0, "B": 1, "C": 2, "A1": 0, "A10": 1}
    assert h["C"]["hierarchy_path"] == "A > B > C" and h["A10"]["hierarchy_path"] == "A1 > A10"
    rec = {x["check_name"]: x["violations"] for x in rows(jobs.check_reconciles(spark, t))}
    assert rec["hierarchy_resolves_every_account"] == 2


def test_cohort_limits(spark):
    df = spark.createDataFrame(
        [("A", 10.0, 0.80, "High", 10), ("B", 10.0, 0.79, "Medium", 180), ("C", 10.0, 0.5, "high", 10),
         ("D", 0.0, None, "High", 10), ("E", 10.0, 0.5, None, 10)],
        "account_id string, jan_feb_monthly_events double, usage_ratio_post_vs_pre double, renewal_risk string, "
        "days_to_contract_event int")
    got = {r["account_id"]: r["f"] for r in df.select("account_id", account_view.reengagement_flag().alias("f")).collect()}
    assert got == {"A": False, "B": True, "C": False, "D": False, "E": False}
