"""Ingest raw JSON, CSV and XML files into typed, partitioned Parquet tables."""
