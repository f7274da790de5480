"""Laws the reports must obey on real-shaped data, and invariance to partitioning."""

import os

import pytest
from compare import _key, _norm

from revlens.operators import staging
from revlens.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_bridge_law_and_retention_bounds(spark, tables):
    movement = jobs.classify_arr_movement(spark, tables)
    negative = movement.filter("opening_arr_usd < 0 or ending_arr_usd < 0").count()
    for b in jobs.arr_bridge(spark, tables).collect():
        if negative == 0:
            assert (b["opening_arr_usd"] + b["new_arr"] + b["expansion_arr"] - b["contraction_arr"] - b["churn_arr"]
                    == b["ending_arr_usd"])
        assert b["net_new_arr"] == b["ending_arr_usd"] - b["opening_arr_usd"]
    for r in jobs.retention_rates(spark, tables).collect():
        assert r["grr"] <= 1 + 1e-12 and r["grr"] <= r["nrr"] + 1e-12


def test_segments_add_up_to_the_bridge(spark, tables):
    whole = {r["period_start"]: r for r in jobs.arr_bridge(spark, tables).collect()}
    parts = jobs.arr_bridge_by_segment(spark, tables).collect()
    for p, w in whole.items():
        mine = [r for r in parts if r["period_start"] == p]
        for c in ["opening_arr_usd", "ending_arr_usd", "new_arr", "churn_arr", "opening_accounts"]:
            assert sum(r[c] for r in mine) == w[c]


def test_stage_totals_equal_open_pipeline(spark, tables):
    stages = jobs.open_deals_by_stage(spark, tables).collect()
    total = jobs.open_deal_value(spark, tables).collect()[0]
    assert sum(r["pipeline_usd"] for r in stages) == total["open_pipeline_usd"]
    assert sum(r["opportunity_count"] for r in stages) == total["open_opportunities"]


def test_reactivation_split_law(spark, tables):
    new = {r["period_start"]: r["new_arr"] for r in jobs.arr_bridge(spark, tables).collect()}
    for r in jobs.arr_reactivation_split(spark, tables).collect():
        assert r["new_logo_arr"] + r["reactivation_arr"] == new[r["period_start"]]


def test_subtree_law(spark, tables):
    rows = jobs.family_arr_rollup(spark, tables).collect()
    by_root = {}
    for r in rows:
        by_root[r["root_account_id"]] = by_root.get(r["root_account_id"], 0) + r["own_arr_usd"]
    for r in rows:
        if r["account_id"] == r["root_account_id"]:
            assert r["subtree_arr_usd"] == by_root[r["account_id"]]


def test_dedupe_is_idempotent(spark, tables):
    once = jobs.dedupe_events(spark, tables)
    raw_shape = once.select("event_id", "account_id", "user_email", "event_name", "event_ts", "session_id", "ingest_seq")
    twice = staging.dedupe_events(raw_shape).select(*once.columns)
    a = sorted([tuple(_norm(v) for v in r) for r in once.collect()], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in twice.collect()], key=_key)
    assert a == b


@pytest.mark.parametrize("name", ["arr_bridge", "account_360", "engagement_daily", "headline_metrics", "dedupe_health"])
def test_partitioning_changes_nothing(spark, tables, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted([tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, tables).collect()], key=_key)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted([tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, tables).collect()], key=_key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
