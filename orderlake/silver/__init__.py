"""Standardized, deduplicated and validated tables, each with a quarantine table."""
