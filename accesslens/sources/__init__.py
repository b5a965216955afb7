"""Readers and writers for file systems, Parquet tables, databases and search indices."""
