"""Bronze layer: ingest landing files into tables without cleaning or dropping records."""
