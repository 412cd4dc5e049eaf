"""Data profiling and quality checks for incoming data."""
