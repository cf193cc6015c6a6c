"""Parquet table storage with atomic updates, so readers never see partial writes."""
