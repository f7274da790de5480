"""Landing the sources from the files in which they are delivered.

A folder holds each source under its table name: `<name>.csv` files, a folder
`<name>` of gzip JSON lines or of API responses, or Parquet. The files decide
how a source is read, and a source whose files have not changed since an earlier
landing is not read again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import conform
from revlens.sources.ingestion import read_api_pages_json, read_csv_source, read_event_log_json
from revlens.sources.tables import RAW_SCHEMAS, RawTables
from revlens.streaming.curated import path_exists

FORMATS = {"csv": r"\.csv(\.gz)?$", "json lines": r"\.jsonl(\.gz)?$", "api pages": r"\.json$", "parquet": r"\.parquet$"}
LANDED = "source string, format string, files bigint, bytes bigint, fingerprint decimal(38,0), path string, landing bigint"


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file with its source, format, size and time of change; contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length", "modificationTime")
    kind = F.coalesce(*[F.when(F.col("path").rlike(pattern), name) for name, pattern in FORMATS.items()])
    source = F.regexp_extract("path", rf"/({'|'.join(RAW_SCHEMAS)})(?:[./])", 1)
    return listed.select(source.alias("source"), kind.alias("format"), "path", "length", "modificationTime").where("source != '' and format is not null")


def _read(spark: SparkSession, folder: str, name: str, kind: str) -> DataFrame:
    inside = os.path.join(folder, name)
    if kind == "csv":
        return read_csv_source(spark, f"{inside}.csv", RAW_SCHEMAS[name])
    if kind == "json lines":
        return read_event_log_json(spark, inside)
    if kind == "api pages":
        return read_api_pages_json(spark, os.path.join(inside, "*", "*.json"))
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{inside}.parquet")


def land_delivered(spark: SparkSession, folder: str, raw_dir: str) -> RawTables:
    """Land every source under `raw_dir` as a typed Parquet table and return the tables.

    `raw_dir/landed` remembers the files behind each table. A source whose files
    are the same as at its last landing keeps its table; any other is written to a
    new folder, so that readers of the earlier one are not disturbed. A missing
    source or one delivered in two formats fails the landing before anything is read.
    """
    stamp = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = {r["source"]: r for r in source_files(spark, folder).groupBy("source").agg(
        F.min("format").alias("format"), F.countDistinct("format").alias("formats"), F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"), F.sum(stamp).alias("fingerprint")).collect()}                       # one row per source
    problems = [f"{name} is missing" for name in RAW_SCHEMAS if name not in found] + [
        f"{name} is delivered in several formats" for name, r in found.items() if r["formats"] > 1]
    if problems:
        raise ValueError(f"cannot land {folder}: {', '.join(sorted(problems))}")
    log = os.path.join(raw_dir, "landed")
    known = {r["source"]: r["last"] for r in spark.read.schema(LANDED).parquet(log).groupBy("source").agg(
        F.max_by(F.struct("fingerprint", "path", "landing"), "landing").alias("last")).collect()} if path_exists(spark, log) else {}
    landing = 1 + max((r["landing"] for r in known.values()), default=0)
    paths, fresh = {}, []
    for name, r in found.items():
        if name in known and known[name]["fingerprint"] == r["fingerprint"]:
            paths[name] = known[name]["path"]
            continue
        paths[name] = os.path.join(raw_dir, f"{name}-{landing}-{uuid.uuid4().hex[:8]}")
        conform(_read(spark, folder, name, r["format"]), RAW_SCHEMAS[name]).write.option("compression", "zstd").parquet(paths[name])
        fresh.append((name, r["format"], r["files"], r["bytes"], r["fingerprint"], paths[name], landing))
    if fresh:
        spark.createDataFrame(fresh, LANDED).coalesce(1).write.mode("append").parquet(log)
    return RawTables(spark, folder, paths)
