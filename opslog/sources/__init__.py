"""Readers and writers: Parquet tables, CSV drops, JSON lines and exports."""
