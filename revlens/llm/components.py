"""Connected components of a graph held in a DataFrame.

The edge table alternates between two star operations: every node hangs its
larger neighbours, then its smaller ones, on the smallest node it knows. The
table ends as one star per component whose centre is the smallest node. Each
pass is written to the shared checkpoint folder, so a lost executor costs at
most one pass, and nothing but two sums of the edge table reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.group_join import join_groups
from revlens.session import materialize


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free hash sum of an edge table."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, as `node`, `component` (its smallest node).

    `edges` has two columns of one orderable type. Repeated edges, self-loops
    and either direction are fine; edges with a NULL end are ignored. An empty
    table gives an empty result.
    """
    left, right = edges.columns
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    current = materialize(pairs.distinct(), "edges")
    before, now = None, _mark(current)
    while now[0] and now != before:
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            current.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n_rows")).withColumn("m", F.least("u", "m"))
        hung = materialize(join_groups(both.where("v > u"), least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(), "hung")
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n_rows"))
        stars = join_groups(hung, lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = materialize(stars.select("e.a", "e.b").where("a > b").distinct(), "edges")
        before, now = now, _mark(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
