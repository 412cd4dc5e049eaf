"""Bronze, silver and gold tables for e-commerce data, built on PySpark."""
