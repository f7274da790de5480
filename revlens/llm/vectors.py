"""Embedding rows as plain byte strings that tasks can stack into matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str | Column) -> Column:
    """True for a non-empty array whose components are all finite numbers."""
    c = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(c) > 0) & finite, F.lit(False))


def vector_rows(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable rows as `vec_id` long and `vector` array<double>."""
    return embeddings.where(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def stack(column) -> np.ndarray:
    """Matrix of an Arrow list column whose lists all have one length."""
    chunk = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    return np.asarray(chunk.flatten()).reshape(len(chunk), -1)
