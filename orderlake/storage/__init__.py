"""Storage for job outputs: layer schemas, Parquet tables and scratch space."""
