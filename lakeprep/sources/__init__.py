"""Data sources: object stores and their Parquet snapshots."""
