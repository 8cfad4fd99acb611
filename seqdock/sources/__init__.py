"""Table sources: the facility's parquet tables and file inventories."""
