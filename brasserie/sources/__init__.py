"""Readers and writers: Parquet extracts, the order topic, CSV exports and cursor extracts."""
