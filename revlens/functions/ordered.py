"""Running totals over a global order without a single-partition window.

Rows are range-partitioned by the order key and written once to the shared
checkpoint folder together with their partition number, so every later step
sees the same partitions. Each partition computes local running sums, and a
table of per-partition totals, one row each, supplies its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.session import materialize


def running_totals(df: DataFrame, order_by: str | Sequence[str | Column], value_cols: Sequence[str],
                   descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add `cum_<v>` (inclusive running sum in key order) for each value column.

    `order_by` is a column name, or a list of names and sort expressions;
    `descending` applies to names only. Rows with equal keys get their sums in
    no promised order, so callers either aggregate per key first or order by
    enough columns. A hot key is spread over partitions only where later
    columns of the order tell its rows apart.
    """
    names = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [(F.col(k).desc() if descending else F.col(k).asc()) if isinstance(k, str) else k for k in names]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()), "ranges")
    totals = parted.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                      for v in value_cols])
    local = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    with_local = parted.select("*", *[F.sum(v).over(local).alias(f"_l_{v}") for v in value_cols])
    out = with_local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"cum_{v}") for v in value_cols])
