"""Monthly usage refreshed from newly landed files. Events built here are made up for the tests."""

import os

import pytest

from revlens.plans import jobs
from revlens.session import SMALL_TASKS
from revlens.sources.tables import read_table
from revlens.streaming import monthly_usage as mu


def _rows(df):
    return sorted((tuple(r) for r in df.select("account_id", "usage_month", *mu.COUNTS).collect()), key=repr)


def test_a_run_that_fails_before_its_log_entry_is_not_seen(spark, data_root, scratch, monkeypatch):
    t = os.path.join(data_root, "sf0.001")
    landed = read_table(spark, t, "product_usage_events")
    mu.refresh_usage(spark, landed.filter("source_file < 'usage/2026/06/'"), scratch)
    first = _rows(mu.published_usage(spark, scratch))
    from revlens.streaming import events as ev
    write = ev.write_partitions

    def broken(*args, **kwargs):
        raise OSError("lost before the log entry")

    monkeypatch.setattr(ev, "write_partitions", broken)
    with pytest.raises(OSError):
        mu.refresh_usage(spark, landed, scratch)
    assert _rows(mu.published_usage(spark, scratch)) == first
    monkeypatch.setattr(ev, "write_partitions", write)
    mu.refresh_usage(spark, landed, scratch)
    assert _rows(mu.published_usage(spark, scratch)) == _rows(jobs.usage_account_monthly(spark, t))


def test_months_are_counted_in_small_tasks(spark, data_root, scratch, monkeypatch):
    landed = read_table(spark, os.path.join(data_root, "sf0.001"), "product_usage_events")
    usual = {k: spark.conf.get(k) for k in SMALL_TASKS}
    monkeypatch.setitem(SMALL_TASKS, "spark.sql.files.maxPartitionBytes", "64k")
    count, tasks = mu.usage.usage_account_monthly, []

    def counted(events):
        tasks.append(events.rdd.getNumPartitions())
        return count(events)

    monkeypatch.setattr(mu.usage, "usage_account_monthly", counted)
    mu.refresh_usage(spark, landed, scratch)
    files = len(spark.read.parquet(os.path.join(scratch, "events")).inputFiles())
    assert tasks == [files]        # at this size no task reads two files
    assert {k: spark.conf.get(k) for k in SMALL_TASKS} == usual
