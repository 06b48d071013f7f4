"""Readers and writers: the warehouse's Parquet tables and CSV extracts."""
