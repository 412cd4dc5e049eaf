"""Change data capture, upserts, rollback and SCD Type 2 history."""
