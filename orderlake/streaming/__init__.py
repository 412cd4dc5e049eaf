"""Restartable Structured Streaming jobs that keep lakehouse tables up to date."""
