"""Exact top-k search by tiled matrix products.

Queries and candidates are dealt into blocks of bounded size. Every pair of a
query block and a candidate block is one tile: a matrix product followed by a
partial selection of each query's best candidates. Tile lists are then merged
in a tree of fixed fan-in, so no task ever sees more than a few short lists of
a query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vectors import stack
from revlens.session import materialize

BLOCK = 4096             # vectors on either side of a tile
FAN_IN = 16              # lists merged at once
_LONG = 2**63 - 1


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held to the range of a 64-bit integer.

    Products that stay below 2**53 are exact in double precision; larger
    components are multiplied as Python integers.
    """
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(x) for x in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -_LONG - 1, _LONG).astype(np.int64)


def _best_of_tile(k: int):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "block": pa.array([], pa.int64()),
                 "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())}
        if not len(left) or not len(right):
            return pa.table(empty)
        right = right.sort_by("vec_id")
        query_ids, ids = np.asarray(left.column("vec_id")), np.asarray(right.column("vec_id"))
        found = []
        candidates, questions = stack(right.column("vector")), stack(left.column("vector"))
        for at in range(0, len(query_ids), 256):
            part = scores(questions[at:at + 256], candidates)
            for query_id, row in zip(query_ids[at:at + 256], part, strict=True):
                others = np.flatnonzero(ids != query_id)
                row = row[others]
                if len(row) > k:   # everything at or above the k-th best score, so ties stay whole
                    chosen = np.flatnonzero(row >= np.partition(row, -k)[-k])
                    others, row = others[chosen], row[chosen]
                first = np.argsort(-row.astype(object) if (row == -_LONG - 1).any() else -row, kind="stable")[:k]
                found.append((np.full(len(first), query_id), ids[others[first]], row[first]))
        query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
        block = np.full(len(query), right.column("block")[0].as_py())
        return pa.table({"query_id": query, "block": block, "vec_id": vec, "score": score})

    return best


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both frames hold `vec_id` long and `vector` array<double> of whole numbers
    without NULLs. Returns `query_id`, `rank` (from 1), `vec_id`, `score`; ties
    go to the smaller vec_id, and a query never finds its own id. Rows that
    share a vec_id count as one, the smallest array; vectors of another length
    than the query's are no candidates. Rows without an id take no part.
    """
    def once(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    candidates, asked = materialize(once(vectors), "candidates"), materialize(once(queries), "queries")
    blocks = max(1, math.ceil(candidates.count() / BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / BLOCK))
    left = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    tile = ["size", "query_block", "block"]
    lists = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(
        _best_of_tile(k), "query_id long, block long, vec_id long, score long")
    best_first = (F.col("score").desc(), F.col("vec_id").asc())
    while True:
        blocks = math.ceil(blocks / FAN_IN)
        lists = lists.withColumn("block", F.floor(F.col("block") / FAN_IN))
        ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "block").orderBy(*best_first)))
        lists = ranked.where(F.col("rank") <= k)
        if blocks == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")
