"""Structured Streaming versions of the jobs, which ingest Parquet files as they arrive."""
