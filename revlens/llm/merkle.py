"""Merkle manifest of a dataset: one root for all documents, and a witness for each.

Documents are the leaves of one tree per group, and the groups' roots the
leaves of a last tree. A tree is built by appending: nodes enter a block one by
one, subtrees of equal size join, and each of the two extends the witnesses of
the other's leaves. Blocks are aligned, so that they can be built side by side;
their roots are appended to the next level in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.ordered import running_totals
from revlens.llm.group_join import join_groups
from revlens.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEIGHT = 12              # levels built in one task, so 4096 nodes to a block


def leaf_digest(fields: Mapping[str, Column]) -> Column:
    """SHA-256 of a row's fields in order, each as its length in bytes, a colon and its value, or a dash if NULL."""
    def encoded(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[encoded(v) for v in fields.values()]).cast("binary"), 256)


def _digest(*nodes: bytes) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def append_nodes(nodes: list[bytes], height: int | None = None) -> tuple[bytes, np.ndarray]:
    """Root of a row of nodes, and every node's siblings from the bottom up.

    A node without a sibling is digested alone and has an empty entry there.
    With `height` the tree is raised to that height, as it is when other nodes
    stand before or after it; else it ends where one node remains.
    """
    height = (len(nodes) - 1).bit_length() if height is None else height
    witness = np.zeros((len(nodes), height), "S64")
    subtrees: list[tuple[int, int, int, bytes]] = []         # height, first node, end, root; open ones, tallest first

    def add(level: int, start: int, end: int, root: bytes) -> None:
        while subtrees and subtrees[-1][0] == level:
            _, first, _, left = subtrees.pop()
            witness[first:start, level], witness[start:end, level] = root, left
            level, start, root = level + 1, first, _digest(left, root)
        subtrees.append((level, start, end, root))

    for at, node in enumerate(nodes):
        add(0, at, at + 1, node)
    while len(subtrees) > 1 or subtrees[0][0] < height:
        level, start, end, root = subtrees.pop()
        add(level + 1, start, end, _digest(root))
    return subtrees[0][3], witness


def _block_builder(height: int) -> Callable[[pa.Table], pa.Table]:
    def build(block: pa.Table) -> pa.Table:
        """Root of one block, and the siblings of its nodes below that."""
        block = block.sort_by("pos")
        nodes = [n.encode() for n in block.column("node").to_pylist()]
        root, witness = append_nodes(nodes, height if block.column("n_nodes")[0].as_py() > 1 << height else None)
        ends = pa.array(np.arange(len(nodes) + 1) * witness.shape[1], pa.int32())
        siblings = pa.ListArray.from_arrays(ends, pa.array(witness.ravel().tolist(), pa.binary()).cast(pa.string()))
        return block.append_column("siblings", siblings).append_column("root", pa.array([root.decode()] * len(nodes)))

    return build


def build_trees(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Add `siblings` (bottom up, empty where there is none) and `root` to the nodes of any number of trees.

    `nodes` has `tree`, `pos` (from 0 in each tree), `node` (hex digest) and
    `n_nodes` (of the tree); further columns are carried along. No task holds
    more than a block of one tree, 2**height nodes.
    """
    most = (nodes.agg(F.max("n_nodes")).first()[0] or 0)
    levels = []
    while True:
        schema = ", ".join(f"`{c}` {t}" for c, t in nodes.dtypes) + ", siblings array<string>, root string"
        built = materialize(nodes.groupBy("tree", F.shiftright("pos", height)).applyInArrow(_block_builder(height), schema), "blocks")
        levels.append(built)
        if most <= 1 << height:
            break
        most = -(-most >> height)
        nodes = built.where(F.col("pos") % (1 << height) == 0).select(
            "tree", F.shiftright("pos", height).alias("pos"), F.col("root").alias("node"),
            F.shiftright(F.col("n_nodes") + ((1 << height) - 1), height).alias("n_nodes"))
    out = levels.pop()
    while levels:
        above = out.select("tree", F.col("pos").alias("block"), F.col("siblings").alias("more"), F.col("root").alias("top"))
        below = levels.pop().withColumn("block", F.shiftright("pos", height))
        out = below.join(above, ["tree", "block"]).withColumns(
            {"siblings": F.concat("siblings", "more"), "root": F.col("top")}).drop("block", "more", "top")
    return out


def fold(node: str | Column, siblings: str | Column, pos: str | Column) -> Column:
    """The root that a node at `pos` leads to with its siblings."""
    node, pos = (F.col(c) if isinstance(c, str) else c for c in (node, pos))
    state = F.struct(node.alias("node"), pos.cast("long").alias("pos"))

    def step(below: Column, sibling: Column) -> Column:
        odd = below["pos"] % 2 == 1
        pair = F.when(odd, F.concat(sibling, below["node"])).otherwise(F.concat(below["node"], sibling))
        return F.struct(F.sha2(pair.cast("binary"), 256).alias("node"), F.shiftright(below["pos"], 1).alias("pos"))

    return F.aggregate(siblings, state, step)["node"]


def manifest(documents: DataFrame, received: Mapping[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """Leaf, roots and siblings of every document, one row per input row.

    The documents of each `lang` are the leaves of its tree in the order of
    `doc_id`, and the trees follow each other by `lang`; NULL comes first in
    both, and rows with equal ids are ordered by their digests. Returns
    `doc_id`, `leaf`, `subroot` (of its language), `root` (of all), `siblings`
    and `pos` in its language's tree, `top_siblings` and `top_pos` in the last
    tree, and `received_leaf`.

    `received` names columns that hold fields as they came back from elsewhere,
    for those fields that may have changed: `received_leaf` is the digest of
    that version of the row. Other columns are ignored.
    """
    fields = {name: F.col(name) for name in FIELDS}
    back = fields | {name: F.col(c) for name, c in (received or {}).items()}
    leaves = materialize(documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
        leaf_digest(fields).alias("node"), leaf_digest(back).alias("received_leaf"), F.lit(1).cast("long").alias("one")), "leaves")
    placed = materialize(running_totals(leaves, ["tree", F.col("doc_id").asc_nulls_first(), "node"], ["one"]).drop("one"), "placed")
    trees = placed.groupBy("tree").agg(F.min("cum_one").alias("first"), F.count("*").alias("n_nodes"), F.count("*").alias("n_rows"))
    nodes = join_groups(placed, trees, "tree").withColumn("pos", F.col("cum_one") - F.col("first")).drop("cum_one", "first")
    built = build_trees(nodes, height)
    roots = materialize(built.where("pos = 0").select("tree", "root", F.lit(1).cast("long").alias("one")), "subroots")
    n_trees = roots.count()
    ranked = running_totals(roots, ["tree"], ["one"]).select(
        F.col("tree").alias("of"), F.lit("").alias("tree"), (F.col("cum_one") - 1).alias("pos"), F.col("root").alias("node"),
        F.lit(n_trees).cast("long").alias("n_nodes"))
    top = materialize(build_trees(ranked, height).select(
        F.col("of").alias("tree"), F.col("pos").alias("top_pos"), F.col("siblings").alias("top_siblings"), F.col("root").alias("top")), "top")
    return built.join(top, "tree").select(
        "doc_id", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), "siblings", "pos",
        "top_siblings", "top_pos", "received_leaf")


def check_received(entries: DataFrame) -> DataFrame:
    """Add `folded_root`, to which each received document leads with its own siblings, and `verified`."""
    subroot = fold("received_leaf", "siblings", "pos")
    return entries.withColumn("folded_root", fold(subroot, "top_siblings", "top_pos")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
