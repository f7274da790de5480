"""Exact duplicates by sorting texts.

Sampled splitters deal the texts into ranges, and an external sort puts equal
ones side by side in each. Neighbours are compared in full, so that a run of
equal texts is found without trusting a fingerprint. Where one range ends and
the next begins, the two texts at the seam are compared in the same way, which
lets a group of copies spread over as many ranges as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.group_join import join_groups
from revlens.session import materialize

LEAD = 32                # leading bytes in a splitter; whole texts would pass through the driver


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted range, and hand on the texts at its two ends."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("part", pa.int32()), ("run", pa.int64()),
                        ("first", pa.bool_()), ("opens", pa.binary()), ("closes", pa.binary())])
    before, run, part = None, -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        body, part = batch.column("body"), batch.column("part")[:1]
        first = np.ones(batch.num_rows, bool)
        first[1:] = pc.not_equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
        first[0] = before is None or body[0].as_py() != before
        runs = run + np.cumsum(first)
        opens = pa.array([body[0].as_py() if before is None else None] + [None] * (batch.num_rows - 1), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_sha256"), batch.column("part"), pa.array(runs), pa.array(first), opens,
             pa.nulls(batch.num_rows, pa.binary())], schema=schema)
        before, run = body[-1].as_py(), int(runs[-1])
    if before is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), part, pa.array([run]), pa.array([False]), pa.nulls(1, pa.binary()),
             pa.array([before], pa.binary())], schema=schema)


def _continued_runs(marks: DataFrame) -> DataFrame:
    """Ranges whose first run goes on from an earlier range, with the range and number of the run it belongs to."""
    ends = materialize(marks.where("opens is not null or closes is not null").groupBy("part").agg(
        F.max("opens").alias("opens"), F.max("closes").alias("closes"), F.max("run").alias("last_run")), "ends")
    in_order = Window.orderBy("part")        # one short row per range
    follows = ends.select("part", "last_run", F.lag("part").over(in_order).alias("prior"))
    seams = follows.join(ends.select("part", "opens"), "part").join(
        ends.select(F.col("part").alias("prior"), "closes"), "prior", "left")
    goes_on = F.coalesce(F.col("opens") == F.col("closes"), F.lit(False))
    joined = materialize(seams.select("part", "last_run", goes_on.alias("goes_on")), "seams")
    starts_here = F.when(~F.col("goes_on") | (F.col("last_run") > 0), F.struct("part", F.col("last_run").alias("run")))
    head = F.last(starts_here, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return joined.select("part", "goes_on", head.alias("head")).where("goes_on").select(
        "part", F.lit(0).cast("long").alias("run"), F.col("head.part").alias("head_part"), F.col("head.run").alias("head_run"))


def exact_duplicates(documents: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest") -> DataFrame:
    """Group of equal texts of every document, one row per input row.

    `normalise` maps the text column to the text that is compared; without it
    texts are taken as they are. Returns `doc_id`, `keep_id` (the smallest id
    of the group, or the largest with `keep="largest"`), `group_size`, `kept`
    and `text_sha256` (of the compared text).

    NULL counts as the empty text. Exactly one row of a group is kept: one with
    the id `keep_id`, which is NULL only if no row of the group has an id.
    Repeated rows are copies like any others. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    body = (normalise(text) if normalise else text).cast("binary")
    by_id = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Texts with the same opening are told apart by their digest, and copies by their ids, so that neither kind can fill a range.
    order = [F.substring("body", 1, LEAD), F.col("text_sha256")]
    dealt = documents.select(F.col("doc_id").cast("long"), body.alias("body")).withColumn("text_sha256", F.sha2("body", 256)).repartitionByRange(
        ranges, *order, by_id)
    in_order = dealt.sortWithinPartitions(*order, "body", by_id).withColumn("part", F.spark_partition_id())
    marks = materialize(in_order.mapInArrow(
        _number_runs, "doc_id long, text_sha256 string, part int, run long, first boolean, opens binary, closes binary"), "runs")
    continued = F.broadcast(materialize(_continued_runs(marks), "continued"))       # at most one row per range
    rows = marks.where("closes is null").select("doc_id", "text_sha256", "part", "run", "first").join(continued, ["part", "run"], "left").select(
        "doc_id", "text_sha256", F.coalesce("head_part", "part").alias("at_part"), F.coalesce("head_run", "run").alias("at_run"),
        (F.col("first") & F.isnull("head_part")).alias("kept"))
    groups = rows.groupBy("at_part", "at_run").agg(
        F.max(F.when(F.col("kept"), F.col("doc_id"))).alias("keep_id"), F.count("*").alias("group_size"), F.count("*").alias("n_rows"))
    return join_groups(rows, groups, ["at_part", "at_run"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
