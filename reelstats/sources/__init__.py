"""Readers for the fetcher's output: Parquet tables, JSON response bodies and CSV snapshots."""
