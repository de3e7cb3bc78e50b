"""Readers and writers: Parquet tables, packed text and NPZ archives."""
