"""Curated tables maintained by merges in which the first received row wins.

Layout: `<table>/<date column>=<d>/batch=<n>/part-*.parquet`, and beside it
`<table>-superseded/batch=<n>` with the rows that a later merge replaced by an
earlier delivery. Each merge writes only its own `batch=<n>` partitions with
dynamic partition overwrite, so re-running one after a failure replaces
exactly what it wrote before. Files may arrive and merge in any order: the row
with the lowest arrival order stays, wherever its date partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import guarded_broadcast, lookup_table
from revlens.session import session_settings


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], spread_by: tuple[str, ...] = ()) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    `spread_by` names columns that split a large partition over several tasks.
    """
    with session_settings(df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.repartitionByRange(*partition_cols, *spread_by).write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_cols).parquet(path)


def column_names(schema: str) -> list[str]:
    return [f.strip().split()[0] for f in schema.split(",")]


def _stored(spark: SparkSession, path: str, schema: str, key: str, order: str, before: int | None = None) -> DataFrame:
    """Rows of the table that no merge has replaced, optionally as they stood before a batch."""
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    rows = rows if before is None else rows.filter(F.col("batch") < before)
    if not path_exists(spark, f"{path}-superseded"):
        return rows
    gone = spark.read.schema(rows.select(key, order, "batch").schema).parquet(f"{path}-superseded")
    gone = gone if before is None else gone.filter(F.col("batch") < before)
    return rows.join(guarded_broadcast(gone.select(key, order), gone.count()), [key, order], "left_anti")


def read_curated(spark: SparkSession, path: str, schema: str, key: str, order: str) -> DataFrame:
    """The curated table in `schema`, one row per key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _stored(spark, path, schema, key, order).select(*column_names(schema))


def merge_first_received(candidates: DataFrame, path: str, schema: str, key: str, order: str, date_col: str,
                         batch: int) -> list:
    """Merge candidates (at most one row per key) as batch `batch`; returns the dates it changed.

    A candidate is stored when its key is new or its `order` is lower than the
    stored row's, which is then marked as superseded. Keys on both sides are
    found by their digests, so that no other stored row is moved. Candidates are
    read several times; costly ones should be materialized by the caller.
    """
    spark = candidates.sparkSession
    cand = candidates.select(*column_names(schema))
    replaced = None
    if path_exists(spark, path):
        known = _stored(spark, path, schema, key, order, batch).select(
            key, F.col(order).alias("_order"), F.col(date_col).alias("_date"))
        digest = F.xxhash64(key).alias("_digest")
        shared = lookup_table(known.select(digest).join(cand.select(digest), "_digest", "left_semi").distinct(), "shared")
        ours, theirs = (df.join(shared, F.xxhash64(key) == F.col("_digest"), "left_semi") for df in (cand.select(key, order), known))
        met = lookup_table(ours.join(theirs, key), "met")
        later = met.filter(F.col(order) >= F.col("_order"))
        cand = cand.join(later.select(key), key, "left_anti")
        replaced = met.filter(F.col(order) < F.col("_order"))
    write_partitions(cand.withColumn("batch", F.lit(batch).cast("bigint")), path, [date_col, "batch"], (key,))
    written = spark.read.schema(f"{schema}, batch bigint").parquet(path).filter(F.col("batch") == batch)
    days = {r[0] for r in written.select(date_col).distinct().collect()}
    if replaced is not None:
        days |= {r[0] for r in replaced.select("_date").distinct().collect()}
        gone = replaced.select(key, F.col("_order").alias(order), F.lit(batch).cast("bigint").alias("batch"))
        write_partitions(gone, f"{path}-superseded", ["batch"], (key,))
    return sorted(d for d in days if d is not None)
