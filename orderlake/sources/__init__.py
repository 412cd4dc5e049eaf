"""Declared schemas and readers for landed CSV files and raw Parquet tables."""
