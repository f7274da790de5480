"""Contiguous shards of near-equal bytes from global prefix sums.

Documents are put in one global order, equal texts side by side. Totals per
partition give every row its position in bytes, and the order is cut at equal
byte targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.ordered import running_totals
from revlens.session import materialize

GROUP_SHARE = 0.05       # a group up to this share of a shard is not cut


def balanced_shards(rows: DataFrame, shards: int, size_col: str, group_col: str, id_col: str) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Shards follow each other in the order of `group_col`, `id_col` and are cut
    at equal targets of the running sum of `size_col` (positive, not NULL); a row
    goes where its middle lies. A cut inside a small group moves to the group's nearer edge; a
    group too large for that is split between its rows. Rows are never split,
    so one row larger than a shard's target makes its shard as large as itself.
    """
    sized = rows.withColumn("_one", F.lit(1).cast("long"))
    placed = materialize(running_totals(sized, [group_col, id_col, size_col], [size_col, "_one"]).withColumn(
        "_at", F.col(f"cum_{size_col}") - F.col(size_col)), "positions")
    total = placed.agg(F.max(f"cum_{size_col}")).first()[0] or 0
    cuts = [total * k // shards for k in range(1, shards)]
    hit = [(F.col("_at") < c) & (F.col(f"cum_{size_col}") > c) for c in cuts]
    if cuts and total:
        # At most one row holds each cut, so these are at most shards - 1 groups.
        groups = [r[0] for r in placed.where(F.exists(F.array(*hit), lambda x: x)).select(group_col).distinct().collect()]
        inner = placed.where(F.col(group_col).isin(groups) | (F.col(group_col).isNull() if None in groups else F.lit(False)))
        extents = inner.groupBy(group_col).agg(F.min("_at"), F.max(f"cum_{size_col}")).collect()
        for _, low, high in extents:
            if high - low <= GROUP_SHARE * total / shards:
                cuts = [(low if c - low <= high - c else high) if low < c < high else c for c in cuts]
    shard = sum((F.when(2 * F.col("_at") + F.col(size_col) >= 2 * c, 1).otherwise(0) for c in cuts), F.lit(0))
    dealt = placed.withColumn("shard", shard.cast("int"))
    first = dealt.groupBy("shard").agg(F.min("cum__one").alias("_first"))   # one row per shard
    return dealt.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("cum__one") - F.col("_first")).alias("slot"))
