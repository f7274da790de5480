"""Renewal calendar, cohort retention and target coverage, computed by hand on made-up rows."""

from decimal import Decimal

from tables import D, TS, account, deal, move, term, usd_rates, write_tables

from revlens.plans import jobs


def test_renewal_calendar_secures_arr_covered_on_its_last_day(spark, scratch):
    # S1 is covered by S2, and S6 by S8 although that has no amount; S4 starts a day late and S7 is another product.
    t = write_tables(spark, scratch, billing_subscriptions=[
        term("S1", "A", D(2026, 1, 1), D(2026, 9, 15), 100), term("S2", "A", D(2026, 9, 15), D(2027, 9, 15), 900),
        term("S3", "B", D(2026, 1, 1), D(2026, 9, 20), 50), term("S4", "B", D(2026, 9, 21), D(2027, 9, 20), 900),
        term("S5", "B", D(2026, 1, 1), D(2026, 9, 20), 7), term("S6", "C", D(2026, 1, 1), D(2026, 9, 1), 20),
        term("S7", "C", D(2026, 8, 1), D(2027, 9, 1), 20, product="Add-on"), term("S8", "C", D(2026, 1, 1), D(2026, 10, 1), None)],
        fx_rates_daily=usd_rates(D(2026, 6, 30)))
    found = {r.end_month: (r.renewal_risk, r.accounts, r.ending_arr_usd, r.secured_arr_usd)
             for r in jobs.renewal_calendar(spark, t).collect()}
    assert found == {D(2026, 9, 1): (None, 3, Decimal(177), Decimal(120)), D(2026, 10, 1): (None, 1, Decimal(0), Decimal(0))}


def test_cohort_retention_ignores_rate_changes_and_late_joiners(spark, scratch):
    rates = [r for day, rate in ((D(2026, 3, 1), "1.100000"), (D(2026, 5, 10), "1.300000"))
             for r in usd_rates(day, currency="EUR", rate=rate)]
    t = write_tables(spark, scratch, billing_subscriptions=[
        term("S1", "A", D(2026, 1, 5), D(2027, 1, 5), 100, "EUR"), term("S2", "B", D(2026, 2, 1), D(2026, 5, 31), 300, "EUR"),
        term("S3", "A", D(2026, 6, 1), D(2027, 6, 1), 60, "EUR"), term("S4", "C", D(2026, 1, 1), D(2026, 2, 1), 500, "EUR"),
        term("S5", "C", D(2026, 4, 1), D(2027, 4, 1), 500, "EUR"), term("S6", "D", D(2026, 1, 1), D(2027, 1, 1), 10, "XXX")],
        fx_rates_daily=rates)
    found = [tuple(r) for r in jobs.arr_cohort_retention(spark, t).orderBy("month_end").collect()]
    assert found == [
        (D(2026, 1, 1), D(2026, 4, 30), 1, 2, Decimal(440), Decimal(440), 1.0),
        (D(2026, 1, 1), D(2026, 5, 31), 2, 2, Decimal(520), Decimal(130), 0.25),
        (D(2026, 1, 1), D(2026, 6, 30), 3, 2, Decimal(520), Decimal(208), 0.4)]


def test_coverage_takes_the_next_quarters_target(spark, scratch):
    t = write_tables(
        spark, scratch, crm_accounts=[account("A")], crm_opportunities=[deal("O1", "A", D(2026, 5, 1), D(2026, 8, 1), 500)],
        crm_opportunity_stage_history=[move("H1", "O1", "1-Discovery", TS(2026, 5, 1))], fx_rates_daily=usd_rates(D(2026, 6, 30)),
        bookings_targets=[{"quarter_start": D(2026, 4, 1), "quarter_end": D(2026, 6, 30), "target_usd": Decimal(1)},
                          {"quarter_start": D(2026, 7, 1), "quarter_end": D(2026, 9, 30), "target_usd": Decimal(200)}])
    row = jobs.bookings_coverage(spark, t).first()
    assert (row.quarter_start, row.quarter_end, row.pipeline_coverage, row.note) == (D(2026, 7, 1), D(2026, 9, 30), 2.5, None)
