"""Incremental ingestion: streaming and batch merges into curated tables."""
