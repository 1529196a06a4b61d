"""Parquet lake tables: storage layout, overwrites and upserts."""
