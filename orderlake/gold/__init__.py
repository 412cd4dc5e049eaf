"""Facts, dimensions and marts for reporting."""
