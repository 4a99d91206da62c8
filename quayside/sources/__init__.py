"""Readers and writers for Parquet extracts, two forms of CSV, and lake tables."""
