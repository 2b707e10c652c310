"""Readers and writers: Parquet tables, delivered CSV files, CSV export."""
