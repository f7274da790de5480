"""Near-duplicate embeddings by randomly rotated binary codes.

Every distinct vector is rotated at random; the signs of its coordinates are
its code, and the code's inner product with the vector it stands for is stored
as a correction factor. Slices of the code deal the vectors into buckets such
that a pair at the similarity threshold shares one with probability `RECALL`.
In a bucket, code and factor give an unbiased estimate of the cosine; only
pairs whose upper confidence bound reaches the threshold are recomputed in
double precision. Large buckets are cut into tiles that meet pairwise.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.group_join import join_groups
from revlens.llm.vectors import stack, usable
from revlens.session import materialize

COSINE = 0.9
RECALL = 0.9995
BUCKET = 400             # intended vectors per bucket when none are alike
TILE = 2048
_DOUBT = 5.0             # standard errors allowed below the threshold before a pair is dismissed
_SEED = 7


def bucket_plan(vectors: int) -> tuple[int, int]:
    """Bits per bucket key and number of keys for so many vectors.

    Two unit vectors at the threshold differ in a random sign with probability
    angle / pi, so a key of b bits agrees with p**b and enough keys are taken
    for one of them to agree with probability `RECALL`.
    """
    bits = max(4, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    agree = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def _rotations(size: int, count: int) -> np.ndarray:
    """`count` random orthogonal matrices side by side, the same in every task."""
    rng = np.random.default_rng([_SEED, size])
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def encode(unit: np.ndarray, code_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes (0/1 matrix, at least `code_bits` wide) and their correction factors."""
    turned = unit @ _rotations(unit.shape[1], -(-code_bits // unit.shape[1]))
    return (turned >= 0).astype(np.uint8), np.abs(turned).mean(axis=1) * math.sqrt(unit.shape[1])


def estimate_cosine(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Unbiased estimate of the cosine of every coded vector with every exact one."""
    size = unit.shape[1]
    turned = unit @ _rotations(size, codes.shape[1] // size)
    signs = codes.astype(np.float64) * 2 - 1
    return signs @ turned.T / (codes.shape[1] / math.sqrt(size)) / factors[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _coder(bits: int, keys: int):
    def code(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.asarray(table.column("size"))
            for size in np.unique(sizes):
                part = table.filter(pa.array(sizes == size))
                codes, factors = encode(_unit(stack(part.column("vector"))), bits * keys)
                slices = codes[:, :bits * keys].reshape(len(codes), keys, bits).astype(np.int64)
                values = slices @ (1 << np.arange(bits, dtype=np.int64))
                out = pa.table({
                    "node": part.column("node"), "copies": part.column("copies"), "size": part.column("size"),
                    "vector": part.column("vector"), "factor": pa.array(factors),
                    "code": pa.array([c.tobytes() for c in np.packbits(codes, axis=1)], pa.binary()),
                    "buckets": pa.array(list(values), pa.list_(pa.int64()))})
                yield from out.to_batches()

    return code


def _linker(bits: int, keys: int):
    def link(members: pa.Table) -> pa.Table:
        """For each vector: links first seen in this bucket, and the least node it hangs together with."""
        order = np.argsort(np.asarray(members.column("node")), kind="stable")
        members = members.take(pa.array(order))
        node, copies = np.asarray(members.column("node")), np.asarray(members.column("copies"))
        tile, at = np.asarray(members.column("tile")), members.column("at")[0].as_py()
        unit = _unit(stack(members.column("vector")))
        width = -(-bits * keys // unit.shape[1]) * unit.shape[1]
        codes = np.unpackbits(np.array([np.frombuffer(c, np.uint8) for c in members.column("code").to_pylist()]),
                              axis=1)[:, :width]
        factors = np.asarray(members.column("factor"))
        buckets = stack(members.column("buckets"))
        spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) * (1 - COSINE ** 2) / (codes.shape[1] - 1)) / factors
        maybe = estimate_cosine(codes, factors, unit) + _DOUBT * spread[:, None] >= COSINE
        np.fill_diagonal(maybe, False)
        if tile.min() != tile.max():
            maybe &= tile[:, None] != tile[None, :]
        maybe |= maybe.T
        linked = np.zeros_like(maybe)
        for i in np.flatnonzero(maybe.any(axis=1)):
            others = np.flatnonzero(maybe[i, i + 1:]) + i + 1
            linked[i, others] = unit[others] @ unit[i] >= COSINE
        linked |= linked.T
        rows = np.flatnonzero(linked.any(axis=1))
        links, least = np.zeros(len(node), np.int64), np.arange(len(node))
        for i in rows:
            others = np.flatnonzero(linked[i])
            fresh = ~(buckets[others, :at] == buckets[i, :at]).any(axis=1)
            links[i] = copies[others[fresh]].sum()
        while True:
            lower = least.copy()
            for i in rows:
                lower[i] = min(lower[i], lower[linked[i]].min())
            if (lower == least).all():
                break
            least = lower
        return pa.table({"node": node[rows], "links": links[rows], "least": node[least[rows]]})

    return link


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and component of every embedding, one row per input row.

    Two vectors of one length are linked when their cosine in double precision
    is at least 0.9. Returns `vec_id`, `n_links` (other rows linked directly),
    `component_id` (smallest vec_id reachable by links) and `kept`
    (vec_id = component_id).

    Vectors that are NULL, empty, zero, or hold NULL or non-finite components
    link with nothing. Equal vectors are compared once and counted as often as
    they occur. A NULL vec_id gives kept = false. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    numbers = F.col(vector_col).cast("array<double>")
    real = usable(numbers) & F.exists(numbers, lambda x: x != 0)
    rows = materialize(embeddings.select(F.col(id_col).cast("long").alias("vec_id"),
                                         F.when(real, F.transform(numbers, lambda x: x + F.lit(0.0))).alias("vector")), "vectors")
    counted = rows.where("vector is not null").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = materialize(counted.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "distinct")
    bits, keys = bucket_plan(distinct.count())

    coded = materialize(distinct.select("node", "copies", "size", "vector").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(
        _coder(bits, keys), "node long, copies long, size int, vector array<double>, factor double, code binary, buckets array<long>"), "codes")
    place = ["size", "at", "bucket"]
    crowded = coded.select("size", F.posexplode("buckets").alias("at", "bucket")).groupBy(place).agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n_rows")).where("n_rows > 1")
    dealt = join_groups(coded.select("*", F.posexplode("buckets").alias("at", "bucket")), crowded, place).withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                           lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j")))
    found = materialize(dealt.withColumn("pair", F.explode(meetings)).groupBy(*place, "pair").applyInArrow(
        _linker(bits, keys), "node long, links long, least long"), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "least"))
    labelled = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", "first_id", "copies", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_rows"))
    known = join_groups(labelled, smallest, "component").select("vector", "n_links", "component_id", F.col("copies").alias("n_rows"))
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return join_groups(rows, known, "vector").select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
