"""Large event logs must move as little as possible: events are shuffled and written once, other steps move keys only.

Without automatic broadcasts, small test tables are planned like large ones. Events built here are made up for the tests.
"""

import glob

import pyarrow.parquet as pq
import pytest
from tables import TS, event, write_tables

from revlens.operators import staging
from revlens.session import checkpoint_dir
from revlens.sources.tables import read_table
from revlens.streaming import curated
from revlens.streaming import events as ev

EVENTS = [event(f"E{i % 50}", "A", TS(2026, 1, 1 + i % 28), i, source=f"f{i // 20}") for i in range(60)]


@pytest.fixture()
def large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _events(spark, folder):
    return read_table(spark, write_tables(spark, folder, product_usage_events=EVENTS), "product_usage_events")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_does_not_shuffle_the_log(large, scratch):
    got = staging.dedupe_events(_events(large, scratch))
    assert "SortMergeJoin" not in _plan(got)
    assert sorted(r["ingest_seq"] for r in got.collect()) == list(range(50))


def _whole_events(spark):
    """Intermediate files that hold more of an event than its keys."""
    folder = checkpoint_dir(spark).removeprefix("file:")
    return [p for p in glob.glob(f"{folder}/**/*.parquet", recursive=True) if "user_email" in pq.read_schema(p).names]


def test_pending_files_are_looked_up_without_shuffling_the_log(large, scratch, monkeypatch):
    plans, merge = [], ev.merge_first_received
    monkeypatch.setattr(ev, "merge_first_received", lambda candidates, *args: plans.append(_plan(candidates)) or merge(candidates, *args))
    got = ev.merge_landed_files(large, _events(large, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/log", files_per_run=2)
    assert len(plans) == 2 and not any("SortMergeJoin" in p for p in plans)
    assert sorted(r["ingest_seq"] for r in got.collect()) == list(range(50))


def test_a_later_batch_is_merged_without_shuffling_it_again(large, scratch, monkeypatch):
    plans, write = [], curated.write_partitions
    monkeypatch.setattr(curated, "write_partitions", lambda df, *args: plans.append(_plan(df)) or write(df, *args))
    ev.merge_landed_files(large, _events(large, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/log", files_per_run=2)
    assert len(plans) == 3 and not any("SortMergeJoin" in p for p in plans)
