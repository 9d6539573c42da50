"""Data ingestion and incremental updates of stored tables."""
