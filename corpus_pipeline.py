"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table
with the same columns; the last returns the place of every token piece. Stages
are written as Parquet under the session's checkpoint folder and read again,
so a failed stage is repeated from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from revlens.llm.jobs import read
from revlens.llm.rows import bound_batches, numbered_copies, row_key
from revlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the labelled ones, does not find toxic."""
    bound_batches(spark)
    return toxicity.acceptable_documents(docs, toxicity.fit_chain(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Texts without words all stay."""
    bound_batches(spark)
    groups = near_duplicates.near_duplicate_groups(docs)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    wordless = F.col("n_shingles") == 0
    staying = groups.where(first | wordless).select(*row_key(text_key="text_key"), wordless.alias("wordless")).distinct()
    met = numbered_copies(docs).join(staying, ["id_key", "text_key"]).where("copy = 1 or wordless")
    return met.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    bound_batches(spark)
    return secret_scan.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    bound_batches(spark)
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
