"""Usage events: streaming ingest, batch merges of landed files and a completeness monitor."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import lookup_table
from revlens.operators import staging, usage
from revlens.sources.tables import RAW_SCHEMAS
from revlens.streaming.curated import merge_first_received, path_exists, read_curated, write_partitions

CURATED_EVENTS = (
    "event_id string, account_id string, user_email string, event_name string, event_ts timestamp_ntz, "
    "event_date date, session_id string, ingest_seq bigint, is_future_event boolean"
)


def landed_event_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landed event files (a folder of them, or one file)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["product_usage_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source_path):
        folder, name = os.path.split(source_path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_dedupe_events(spark: SparkSession, source_path: str, target_path: str, checkpoint_path: str,
                         as_of: date = DEFAULTS.as_of, max_files_per_trigger: int | None = None,
                         after_batch=None) -> DataFrame:
    """Stream landed event files into the curated, deduplicated events table.

    Structured Streaming tracks which files each micro-batch read in its
    checkpoint, so a restart resumes where it stopped. Each micro-batch keeps
    the first received row per event_id within the batch and merges it: the
    lowest ingest_seq wins across batches, in any order of arrival. Runs until
    the landed files are consumed (available-now trigger).
    `after_batch(days, batch_id)`, if given, runs after each batch with the
    event dates it changed.
    """
    src = landed_event_stream(spark, source_path, max_files_per_trigger)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        days = merge_first_received(staging.dedupe_events(batch_df, as_of), target_path, CURATED_EVENTS,
                                    "event_id", "ingest_seq", "event_date", batch_id)
        if after_batch is not None and days:
            after_batch(days, batch_id)

    q = (src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_curated(spark, target_path, CURATED_EVENTS, "event_id", "ingest_seq")


def merge_landed_files(spark: SparkSession, landed: DataFrame, target_path: str, log_path: str,
                       as_of: date = DEFAULTS.as_of, files_per_run: int | None = None,
                       max_runs: int | None = None, after_merge=None) -> DataFrame:
    """Batch runs that merge not-yet-merged landed event files into the curated table.

    The merge log (`log_path`) records each merged source_file with its run
    number. A run takes the pending files in arrival order (lowest
    ingest_seq first), up to `files_per_run`, merges their lines with the
    lowest ingest_seq winning, then appends its log partition. A run that
    failed before logging is simply redone: its batch partitions are
    overwritten, so repeating a run changes nothing.
    `after_merge(days, run)`, if given, runs before a run is logged, with the
    event dates it changed.
    """
    runs = 0
    while max_runs is None or runs < max_runs:
        done = (spark.read.parquet(log_path).select("source_file", "run")
                if path_exists(spark, log_path) else spark.createDataFrame([], "source_file string, run bigint"))
        last_run = done.agg(F.max("run")).collect()[0][0]
        run = 0 if last_run is None else int(last_run) + 1
        pending = (landed.groupBy("source_file").agg(F.min("ingest_seq").alias("first_seq"))
                   .join(done.select("source_file"), "source_file", "left_anti"))
        if files_per_run:
            pending = pending.orderBy("first_seq", "source_file").limit(files_per_run)
        pending = lookup_table(pending.select("source_file"), "pending")
        if pending.isEmpty():
            break
        lines = landed.join(pending, "source_file", "left_semi")
        days = merge_first_received(staging.dedupe_events(lines, as_of), target_path, CURATED_EVENTS,
                                    "event_id", "ingest_seq", "event_date", run)
        if after_merge is not None:
            after_merge(days, run)
        write_partitions(pending.withColumn("run", F.lit(run).cast("bigint")), log_path, ["run"])
        runs += 1
    return read_curated(spark, target_path, CURATED_EVENTS, "event_id", "ingest_seq")


def completeness_monitor(spark: SparkSession, source_path: str, state_path: str, checkpoint_path: str,
                         as_of: date = DEFAULTS.as_of, window_days: int = DEFAULTS.monitor_window_days,
                         threshold: float = DEFAULTS.monitor_threshold,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming monitor of daily event volume against its trailing baseline.

    The stream maintains the curated events (first received per id, so a
    redelivery never counts twice) and, after every micro-batch, recomputes
    daily counts only for the dates the batch touched, overwriting those date
    partitions of the daily table. Late events therefore revise their own
    day. The trailing baseline is then a window over the (small) daily table.
    """
    events_path = os.path.join(state_path, "events")
    daily_path = os.path.join(state_path, "daily")

    def update(days, batch_id):
        curated = read_curated(spark, events_path, CURATED_EVENTS, "event_id", "ingest_seq")
        counts = (curated.filter(F.col("event_date").isin(days) & ~F.col("is_future_event"))
                  .groupBy("event_date").agg(F.count(F.lit(1)).alias("events"),
                                             F.countDistinct("account_id").alias("active_accounts")))
        touched = spark.createDataFrame([(d,) for d in days], "event_date date")
        filled = touched.join(counts, "event_date", "left").fillna(0, ["events", "active_accounts"])
        write_partitions(filled, daily_path, ["event_date"])

    stream_dedupe_events(spark, source_path, events_path, checkpoint_path, as_of, max_files_per_trigger, update)
    schema = "events bigint, active_accounts bigint, event_date date"
    daily = (spark.read.schema(schema).parquet(daily_path).where("events > 0") if path_exists(spark, daily_path)
             else spark.createDataFrame([], schema))
    return usage.completeness(daily, window_days, threshold)
