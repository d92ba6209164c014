"""Readers and writers: landed Parquet tables, JSON drop files and report sinks."""
