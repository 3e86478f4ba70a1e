"""Data sources: Parquet tables, message topics, feed files and warehouses."""
