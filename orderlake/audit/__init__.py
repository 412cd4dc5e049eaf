"""Audit reports for the data marts: lineage, reconciliations and restatements."""
