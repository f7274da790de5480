"""Sources and sinks: CSV, JSON-lines and API page readers, cursor chains and the ingestion log."""

import gzip
import json
import os

import pytest
from tables import D, TS, write_tables

from revlens.plans import jobs
from revlens.sources import api_pages
from revlens.sources.tables import read_table


def _pages(rows):
    base = {"page": None, "page_size": 25, "next_cursor": None, "results": [], "error": None, "status": 200,
            "retry_after_seconds": None, "retry_url": None, "received_at": TS(2026, 7, 1)}
    return [{**base, **r} for r in rows]


def _item(sid, acc="A"):
    return {"snapshot_id": sid, "account_id": acc, "snapshot_month": D(2026, 1, 1), "health_score": 50.0,
            "csm_user_id": "U1", "renewal_risk": "Medium", "open_tickets": 1}


def test_cursor_chain_missing_page_fails(spark, scratch):
    pages = _pages([{"request": "x/cursor_001.json", "extract_id": "x", "page": 1, "next_cursor": "x/cursor_002"}])
    t = write_tables(spark, scratch, cs_health_pages=pages)
    with pytest.raises(Exception):
        jobs.resolve_cursor_chain(spark, t).collect()
    lenient = api_pages.check_cursor_chains(read_table(spark, t, "cs_health_pages")).collect()
    assert lenient and not lenient[0]["chain_complete"]


def test_cursor_chain_too_long_fails(spark, scratch):
    rows = [{"request": f"x/cursor_{i:03d}.json", "extract_id": "x", "page": i, "next_cursor": f"x/cursor_{i + 1:03d}"}
            for i in range(1, 6)]
    rows[-1]["next_cursor"] = None
    t = write_tables(spark, scratch, cs_health_pages=_pages(rows))
    assert len(jobs.resolve_cursor_chain(spark, t, max_requests=5).collect()) == 5
    with pytest.raises(Exception):
        jobs.resolve_cursor_chain(spark, t, max_requests=4).collect()
