"""Analytics on the lakehouse tables: SQL reports, customer behaviour and approximate aggregates."""
