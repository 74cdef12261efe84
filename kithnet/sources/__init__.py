"""Readers and writers for text exports, text reports, Parquet tables and merged tables."""
