"""Monthly usage kept up to date from newly landed event files.

Under one folder lie the curated events, the log of merged files and the
monthly table. A run merges its files, counts the months anew whose events
changed, and writes them beside the earlier versions of those months. The log
entry comes last and publishes the run: readers take each month's latest
version among the logged runs, so a run that failed halfway is never seen and
is simply redone.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.operators import usage
from revlens.session import SMALL_TASKS, session_settings
from revlens.streaming.curated import path_exists, read_curated, write_partitions
from revlens.streaming.events import CURATED_EVENTS, merge_landed_files

COUNTS = ("event_count", "active_users", "session_count")
VERSIONS = "account_id string, event_count bigint, active_users bigint, session_count bigint, run bigint, usage_month date"


def last_run(spark: SparkSession, home: str) -> int:
    """Number of the last published run, -1 before the first."""
    log = os.path.join(home, "merged_files")
    last = spark.read.parquet(log).agg(F.max("run")).first()[0] if path_exists(spark, log) else None
    return -1 if last is None else int(last)


def published_usage(spark: SparkSession, home: str, run: int | None = None) -> DataFrame:
    """Usage per account and month as last published, or as it stood after `run`."""
    run = last_run(spark, home) if run is None else run
    path = os.path.join(home, "monthly_usage")
    if run < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], VERSIONS).drop("run")
    versions = spark.read.schema(VERSIONS).parquet(path).filter(F.col("run") <= run)
    latest = versions.groupBy("usage_month").agg(F.max("run").alias("run"))       # one row per month
    return versions.join(F.broadcast(latest), ["usage_month", "run"]).filter("event_count > 0").select("account_id", "usage_month", *COUNTS)


def refresh_usage(spark: SparkSession, landed: DataFrame, home: str, as_of: date = DEFAULTS.as_of, files_per_run: int | None = None) -> None:
    """Merge the event files that are not merged yet, and publish the months they change."""
    events = os.path.join(home, "events")

    def recount(days, run):
        months = sorted({d.replace(day=1) for d in days})
        if not months:
            return
        changed = F.trunc("event_date", "month").isin(months)
        within = F.col("event_date").between(months[0], F.last_day(F.lit(months[-1])))      # prunes the date partitions
        current = read_curated(spark, events, CURATED_EVENTS, "event_id", "ingest_seq").filter(within & changed & ~F.col("is_future_event"))
        # a month that lost all its events keeps one empty row, which hides its earlier version
        emptied = spark.createDataFrame([(m, 0) for m in months], "usage_month date, event_count bigint")
        counted = usage.usage_account_monthly(current).unionByName(emptied, allowMissingColumns=True)
        write_partitions(counted.withColumn("run", F.lit(run).cast("bigint")), os.path.join(home, "monthly_usage"), ["run", "usage_month"], ("account_id",))

    with session_settings(spark, SMALL_TASKS):
        merge_landed_files(spark, landed, events, os.path.join(home, "merged_files"), as_of, files_per_run, after_merge=recount)


def usage_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts and months whose published figures differ, with both; those of an added or removed row are NULL."""
    sides = [df.select("account_id", "usage_month", *[F.col(c).alias(f"{side}_{c}") for c in COUNTS]) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("account_id", "usage_month").agg(
        *[F.max(f"{side}_{c}").alias(f"{side}_{c}") for c in COUNTS for side in ("old", "new")])
    same = F.lit(True)
    for c in COUNTS:
        same &= F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return both.filter(~same)
