"""Durable storage: shared scratch space and Parquet tables with atomic commits."""
