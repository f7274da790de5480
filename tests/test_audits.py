"""Each audit rule finds its defect and leaves a near miss alone. All rows are made up for the test."""

from tables import D, TS, account, deal, event, move, term, usd_rates, write_tables

from revlens.plans import jobs


def _page(request, extract="x", **values):
    return {"request": f"{extract}/{request}.json", "extract_id": extract, "page_size": 25, "status": 200,
            "received_at": TS(2026, 7, 1), **values}


def _snapshot(sid, aid, month):
    return {"snapshot_id": sid, "account_id": aid, "snapshot_month": D(2026, month, 1), "health_score": 50.0,
            "csm_user_id": "U1", "renewal_risk": "Low", "open_tickets": 0}


def test_every_rule_counts_its_own_defect(spark, scratch):
    t = write_tables(
        spark, scratch,
        crm_accounts=[account("A", region=None, domain=" ACME.example "), account("B", segment=None),
                      account("C", domain="other.example", currency="EUR")],
        crm_opportunities=[
            deal("zero", "A", D(2026, 1, 1), D(2026, 2, 1), 0), deal("minus", "A", D(2026, 1, 1), D(2026, 2, 1), -1),
            deal("cent", "A", D(2026, 1, 1), D(2026, 1, 1), "0.01"), deal("early", "A", D(2026, 1, 2), D(2026, 1, 1), 5),
            deal("foreign", "C", D(2026, 1, 1), D(2026, 2, 1), 5), deal("home", "C", D(2026, 1, 1), D(2026, 2, 1), 5, currency="EUR")],
        crm_opportunity_stage_history=[
            move("H1", "zero", "2-Qualified", TS(2026, 6, 30, 23, 59)), move("H2", "zero", "3-Proposal", TS(2026, 7, 1)),
            move("H3", "minus", "2-Qualified", TS(2026, 2, 1))],
        billing_subscriptions=[
            term("S1", "A", D(2026, 1, 1), D(2026, 12, 31), 10, replaced_by="S2"), term("S2", "A", D(2026, 7, 1), D(2027, 7, 1), 10),
            term("S3", "B", D(2026, 1, 1), D(2026, 12, 31), 10, replaced_by="S4"), term("S4", "B", D(2026, 6, 30), D(2027, 7, 1), 10),
            term("S5", "C", D(2026, 7, 1), D(2027, 7, 1), 10)],
        product_usage_events=[
            event("E1", "A", TS(2026, 1, 1), 1), event("E1", "A", TS(2026, 1, 1), 2), event("E2", "A", TS(2026, 6, 30, 23, 59), 3),
            event("E3", "A", TS(2026, 7, 1), 4)],
        cs_health_pages=[
            _page("cursor_001", page=1, next_cursor="x/cursor_002",
                  results=[_snapshot("H1", "A", 1), _snapshot("H1", "A", 1), *[_snapshot(f"B{m}", "B", m) for m in range(1, 13)]]),
            _page("cursor_002", status=429, error="rate_limited", retry_url="x/retry.json"), _page("retry", page=2, results=[]),
            _page("stray", status=429, error="rate_limited")],
        fx_rates_daily=usd_rates(D(2026, 6, 30)))
    got = {r["issue"]: r["affected_rows"] for r in jobs.audit_report(spark, t).collect()}
    assert got == {
        "nonpositive_amount": 2, "close_before_create": 1, "replaced_terms": 2, "future_active_successors": 1,
        "duplicate_events": 1, "future_events": 1, "duplicate_snapshots": 1, "rate_limits": 1, "missing_region": 1,
        "missing_segment": 1, "shared_domains": 2, "missing_history": 4, "future_transitions": 1, "currency_mismatch": 1,
        "health_coverage": 1}
