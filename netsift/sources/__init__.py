"""Readers and writers for Parquet tables, CSV files, the JSON summary and atomically published outputs."""
