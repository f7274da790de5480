"""Merges, chains and windows must not depend on when or in what order data lands.

All accounts, events and API responses here are made up for the tests.
"""

import datetime as dt
import json
import os
import shutil

import pytest
from tables import D, TS, account, deal, event, move, usd_rates, write_tables
from test_sources import _pages
from revlens.plans import jobs
from revlens.sources.api_pages import dedupe_health, flatten_health_pages, resolve_cursor_chain
from revlens.sources.tables import read_table
from revlens.streaming import events as ev


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


LATE = [event("E1", "A", TS(2026, 1, 2), 9, source="f2"), event("E2", "A", TS(2026, 1, 2), 8, source="f2")]
EARLY = [event("E1", "A", TS(2026, 1, 1), 1, source="f1"), event("E3", "A", TS(2026, 1, 1), 2, source="f1")]


def test_earlier_delivery_merged_later_replaces_the_stored_row(spark, scratch):
    both = jobs.dedupe_events(spark, write_tables(spark, f"{scratch}/all", product_usage_events=LATE + EARLY))
    target, log = f"{scratch}/curated", f"{scratch}/log"
    late = write_tables(spark, f"{scratch}/late", product_usage_events=LATE)
    ev.merge_landed_files(spark, read_table(spark, late, "product_usage_events"), target, log)
    got = ev.merge_landed_files(spark, read_table(spark, f"{scratch}/all", "product_usage_events"), target, log)
    assert _rows(got.select(both.columns)) == _rows(both)


def test_stream_and_monitor_take_files_in_any_order(spark, scratch):
    landed = f"{scratch}/landed"
    os.makedirs(landed)

    def land(name, rows):
        folder = write_tables(spark, f"{scratch}/{name}", product_usage_events=rows)
        part = next(f for f in os.listdir(f"{folder}/product_usage_events.parquet") if f.endswith(".parquet"))
        shutil.copy(f"{folder}/product_usage_events.parquet/{part}", f"{landed}/{name}.parquet")

    land("late", LATE)
    ev.stream_dedupe_events(spark, landed, f"{scratch}/c", f"{scratch}/k")
    ev.completeness_monitor(spark, landed, f"{scratch}/m", f"{scratch}/mk")
    land("early", EARLY)
    got = ev.stream_dedupe_events(spark, landed, f"{scratch}/c", f"{scratch}/k")
    assert {r["event_id"]: r["ingest_seq"] for r in got.collect()} == {"E1": 1, "E2": 8, "E3": 2} and got.count() == 3
    days = ev.completeness_monitor(spark, landed, f"{scratch}/m", f"{scratch}/mk").collect()
    assert [(r["event_date"], r["events"]) for r in days] == [(D(2026, 1, 1), 2), (D(2026, 1, 2), 1)]


def test_monitor_with_future_events_only(spark, scratch):
    t = write_tables(spark, f"{scratch}/t", product_usage_events=[event("E1", "A", TS(2026, 8, 1), 1)])
    assert ev.completeness_monitor(spark, f"{t}/product_usage_events.parquet", f"{scratch}/m", f"{scratch}/k").count() == 0


def _frame(spark, scratch, rows, name="p"):
    return read_table(spark, write_tables(spark, f"{scratch}/{name}", cs_health_pages=_pages(rows)), "cs_health_pages")


def test_stray_responses_do_not_limit_a_chain(spark, scratch):
    rows = [{"request": "x/cursor_001.json", "extract_id": "x", "next_cursor": "x/cursor_002", "page": 1},
            {"request": "x/cursor_002.json", "extract_id": "x", "page": 2}]
    rows += [{"request": f"x/stray_{i}.json", "extract_id": "x", "page": 9} for i in range(900)]
    assert resolve_cursor_chain(_frame(spark, scratch, rows)).count() == 2


def test_error_without_retry_fails(spark, scratch):
    rows = [{"request": "x/cursor_001.json", "extract_id": "x", "status": 429, "error": "rate_limited", "results": None}]
    with pytest.raises(Exception, match="no address to retry"):
        resolve_cursor_chain(_frame(spark, scratch, rows)).collect()


def test_groups_without_events_in_the_windows_keep_their_row(spark, scratch):
    t = write_tables(spark, f"{scratch}/t", crm_accounts=[account("A")],
                     product_usage_events=[event("E1", "A", TS(2025, 2, 1), 1, name="rare"), event("E2", "A", TS(2026, 3, 12), 2)])
    got = {(r["dimension"], r["value"]): r["incident_events"] for r in jobs.incident_loss_by_group(spark, t).collect()}
    assert got == {("event_name", "rare"): 0, ("event_name", "api.call"): 1, ("region", "AMER"): 1}


def test_snapshot_features_of_a_nameless_account(spark, scratch):
    t = write_tables(
        spark, f"{scratch}/t", crm_accounts=[account("A", name=None)], fx_rates_daily=usd_rates(D(2025, 1, 1)),
        crm_opportunities=[deal("O1", "A", D(2025, 1, 1), D(2026, 12, 1), 10)],
        crm_opportunity_stage_history=[move("H1", "O1", "2-Qualification", dt.datetime(2026, 3, 30, 0, 0, 0, 500_000))])
    rows = [r for r in jobs.snapshot_features(spark, t).collect() if r["snapshot_date"] == D(2026, 3, 31)]
    assert [(r["region"], r["segment"], r["stage_age_days"]) for r in rows] == [("AMER", "SMB", 0)]
