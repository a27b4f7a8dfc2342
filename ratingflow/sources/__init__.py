"""Readers and writers: parquet tables of a data folder, JSON-lines review files and JSON array files."""
