"""Readers and writers for CSV, Parquet, JSON documents and tables updated in place."""
