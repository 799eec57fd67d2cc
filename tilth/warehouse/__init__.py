"""Storage layer: Parquet tables and file outputs with atomic writes."""
