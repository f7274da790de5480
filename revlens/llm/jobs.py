"""One job per corpus operator, each over the whole of its table.

Every job takes the session and the folder of landed tables and returns the
operator's decisions as a compact table of ids, counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    collocations, exact_duplicates, mixing, near_duplicates, packing, secret_scan, sharding, token_counts, toxicity, vector_duplicates,
    vector_search,
)
from revlens.llm.vectors import vector_rows
from revlens.session import materialize


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed corpus table."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.col("n_shingles").cast("long"), "component_id", "kept")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document; the row with the largest id stays."""
    return exact_duplicates.exact_duplicates(read(spark, tables_dir, "documents"), keep="largest")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return vector_duplicates.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, on components scaled to whole numbers."""
    rows = vector_rows(read(spark, tables_dir, "embeddings"), "vec_id", "embedding").select(
        "vec_id", F.transform("vector", lambda x: F.floor(F.lit(64.0) * x).cast("double")).alias("vector"))
    return vector_search.top_matches(rows, rows.where("vec_id % 20 = 0"), k=20)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).drop("text_key")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards of near-equal UTF-8 bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    dealt = sharding.balanced_shards(materialize(rows, "sizes"), 16, "size", "text_key", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_pieces(packing.token_pieces(read(spark, tables_dir, "documents")))


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a chain fitted on the labelled ones."""
    documents = read(spark, tables_dir, "documents")
    return toxicity.score_documents(documents, toxicity.fit_chain(documents, read(spark, tables_dir, "labels")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and checksum of the plain ones, and all spans."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", *[count(k) for k in secret_scan.KINDS], F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
