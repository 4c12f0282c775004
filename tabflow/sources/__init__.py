"""Readers and writers: Parquet tables, workbooks, CSV files, JSON exports and persisted state."""
