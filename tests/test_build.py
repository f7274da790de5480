"""Builds from delivered files, publication, and reports on published events. All rows are made up for the tests."""

import gzip
import json
import os

import pytest
from tables import D, TS, account, deal, event, move, term, usd_rates, write_tables
from revlens.operators import staging
from revlens.sources.landing import land_delivered
from revlens.sources.tables import TABULAR_SOURCES, read_table


def _tables():
    user = {"user_id": "U1", "full_name": "Ada", "email": "a@x.example", "role": "AE", "manager_user_id": None, "region": "AMER", "team": "t",
            "hire_date": D(2020, 1, 1), "is_active": "True"}
    page = {"request": "x/cursor_001.json", "extract_id": "x", "page": 1, "page_size": 25, "status": 200, "received_at": TS(2026, 7, 1),
            "results": [{"snapshot_id": "H1", "account_id": "A", "snapshot_month": D(2026, 6, 1), "health_score": 50.0, "csm_user_id": "U1",
                         "renewal_risk": "Low", "open_tickets": 1}]}
    return {
        "crm_users": [user], "crm_accounts": [account("A"), account("B", "Two, \"quoted\"", parent="A")],
        "crm_opportunities": [deal("O1", "A", D(2026, 1, 1), D(2026, 5, 1), 100, "True", "True", "5-Closed Won"), deal("O2", "B", D(2026, 1, 1), D(2026, 9, 1), 7)],
        "crm_opportunity_stage_history": [move("M1", "O2", "2-Qualified", TS(2026, 2, 1))],
        "billing_subscriptions": [term("S1", "A", D(2026, 1, 1), D(2027, 1, 1), 100)], "fx_rates_daily": usd_rates(D(2025, 6, 30), D(2026, 3, 31), D(2026, 6, 30)),
        "product_usage_events": [event("E1", "A", TS(2026, 3, 5), 0), event("E2", "A", TS(2026, 3, 12), 1), event("E1", "A", TS(2026, 3, 5), 2, session="again")],
        "cs_health_pages": [page]}


def _deliver(spark, landed, folder):
    """The same rows as CSV files, gzip JSON lines and API responses."""
    for name in TABULAR_SOURCES:
        read_table(spark, landed, name).coalesce(1).write.option("header", True).option("escape", '"').csv(os.path.join(folder, f"{name}.csv"))
    os.makedirs(os.path.join(folder, "product_usage_events"))
    with gzip.open(os.path.join(folder, "product_usage_events", "events-00.jsonl.gz"), "wt") as f:
        for e in _tables()["product_usage_events"]:
            f.write(json.dumps({k: str(v) for k, v in e.items() if k not in ("source_file", "ingest_seq")}) + "\n")
    os.makedirs(os.path.join(folder, "cs_health_pages", "x"))
    with open(os.path.join(folder, "cs_health_pages", "x", "cursor_001.json"), "w") as f:
        json.dump({"page": 1, "page_size": 25, "next_cursor": None, "results": _tables()["cs_health_pages"][0]["results"]}, f, default=str)


def test_missing_source_is_named(spark, scratch):
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/crm_users.csv", "w") as f:
        f.write("user_id\nU1\n")
    with pytest.raises(ValueError, match="crm_accounts is missing"):
        land_delivered(spark, f"{scratch}/files", f"{scratch}/raw")


def test_repeated_ids_are_found_without_sorting_the_log(spark, scratch):
    rows = [event(f"E{i % 900}", "A", TS(2026, 1, 1 + i % 28), i, session=str(i)) for i in range(1000)]
    t = write_tables(spark, scratch, product_usage_events=[*rows, rows[0]])
    got = staging.dedupe_events(read_table(spark, t, "product_usage_events").repartition(5))
    assert {(r["event_id"], r["session_id"]) for r in got.collect()} == {(f"E{i}", str(i)) for i in range(900)} and got.count() == 900
