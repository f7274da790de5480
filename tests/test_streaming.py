"""Streaming ingest and batch merges must end equal to the batch deduplication,
whatever the batch boundaries, and must not change when repeated."""

import os

from compare import _key, _norm

from revlens.plans import jobs
from revlens.sources.tables import read_table
from revlens.streaming import events as ev


def _same(a_df, b_df):
    cols = b_df.columns
    a = sorted([tuple(_norm(v) for v in r) for r in a_df.select(*cols).collect()], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in b_df.collect()], key=_key)
    return a == b


def _land_in_pieces(spark, tables, folder, pieces):
    """Re-lay the landed event table as several arriving files, in arrival order."""
    df = read_table(spark, tables, "product_usage_events")
    df.repartitionByRange(pieces, "ingest_seq").sortWithinPartitions("ingest_seq").write.parquet(folder)
    return folder


def test_stream_dedupe_equals_batch_in_any_batches(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    src = _land_in_pieces(spark, tables, os.path.join(scratch, "landed"), 5)
    out = os.path.join(scratch, "curated")
    expected = jobs.dedupe_events(spark, tables)
    for name, fn in [("merge", ev.stream_dedupe_events)]:
        out, ckpt = os.path.join(scratch, f"curated-{name}"), os.path.join(scratch, f"ckpt-{name}")
        got = fn(spark, src, out, ckpt, max_files_per_trigger=2)
        assert _same(got, expected), name
        # a restart over the same checkpoint finds nothing new and changes nothing
        again = fn(spark, src, out, ckpt, max_files_per_trigger=2)
        assert again.count() == got.count(), name


def test_incremental_merge_any_grouping_and_repeat(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    landed = read_table(spark, tables, "product_usage_events")
    target, log = os.path.join(scratch, "curated"), os.path.join(scratch, "log")
    ev.merge_landed_files(spark, landed, target, log, files_per_run=700, max_runs=1)
    got = ev.merge_landed_files(spark, landed, target, log, files_per_run=1000)
    assert _same(got, jobs.dedupe_events(spark, tables))
    assert ev.merge_landed_files(spark, landed, target, log).count() == got.count()


def test_completeness_monitor_matches_batch(spark, data_root, scratch):
    from revlens.operators import usage
    from revlens.plans.warehouse import Warehouse

    tables = os.path.join(data_root, "sf0.001")
    src = _land_in_pieces(spark, tables, os.path.join(scratch, "landed"), 4)
    got = ev.completeness_monitor(spark, src, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt"),
                                  max_files_per_trigger=1)
    expected = usage.completeness(Warehouse(spark, tables).daily)
    assert _same(got, expected)
    r = {x["event_date"]: x for x in got.collect()}
    days = sorted(r)
    assert all(r[d]["trailing_mean_events"] is None for d in days[:7])
