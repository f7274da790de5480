"""Whole rows under a key, and the size of the batches in which they reach Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BATCH_ROWS = 500         # texts handed to a Python worker at once


def row_key(doc_id: str = "doc_id", text_key: str | Column | None = None) -> list[Column]:
    """Columns `id_key` and `text_key`, never NULL, that are equal for rows with equal id and text."""
    text_key = F.xxhash64("text") if text_key is None else text_key
    return [F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit("")).alias("id_key"),
            (F.col(text_key) if isinstance(text_key, str) else text_key).alias("text_key")]


def numbered_copies(documents: DataFrame) -> DataFrame:
    """Every row whole in `row`, with its key and its number among the rows of that key in `copy`.

    Packed like this, the documents may have columns of any name. The rows end up
    dealt out by their key, so that a join on it needs no further shuffle.
    """
    packed = documents.select(F.struct("*").alias("row"), *row_key())
    return packed.withColumn("copy", F.row_number().over(Window.partitionBy("id_key", "text_key").orderBy("text_key")))


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python in small batches: a thousand long texts fill the memory of a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
