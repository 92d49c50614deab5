"""Readers and writers: Parquet tables, text folders, CSV files and text sinks."""
